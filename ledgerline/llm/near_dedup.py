"""Near-duplicate groups of documents by SuperMinHash.

Every shingle ranks all places of a signature by a permutation of its own, and a
place keeps the lowest rank (with a random fraction) that any shingle gives it.
Ranks of one shingle never repeat, which makes the estimate steadier than
independent hashes, and a signature is finished as soon as no later rank can
lower it. Signatures are cut into bands; texts that share a band are compared on
their full shingle sets, and linked texts form groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import hint_small, read_documents, stage, text_slices
from ledgerline.llm.components import components
from ledgerline.llm.word_hashes import hash_words, mix, shingle_sets

# Two texts of similarity 0.8 share none of 32 bands of 4 places with probability
# (1 - 0.8^4)^32, about 5 in 100 million.
PLACES, BANDS = 128, 32
# Share of equal places below which a similarity of 0.8 is out of the question
# (about six standard deviations).
HOPELESS = 0.6
# A task compares a block of texts with another one. A block has about this many texts
# at most, with about this many shingles (16 MB).
BLOCK_TEXTS, BLOCK_SHINGLES = 4_096, 2_000_000
COMPARED = 64  # texts compared with one at once
_RANK_BITS = np.uint64(56)


def super_min_hash(sets: list[np.ndarray]) -> np.ndarray:
    """One signature row of PLACES numbers for each set, which must not be empty."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    signatures = np.full((len(sets), PLACES), np.iinfo(np.uint64).max)
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    pending = np.arange(len(sets))
    # An odd step visits every place once, in an order of the shingle's own.
    spread = mix(shingles, 2)
    place = (spread % np.uint64(PLACES)).astype(np.int64)
    step = (spread >> np.uint64(32)).astype(np.int64) % PLACES | 1
    for rank in range(PLACES):
        values = (mix(shingles, rank + 3) >> (np.uint64(64) - _RANK_BITS)) | np.uint64(rank << 56)
        np.minimum.at(signatures.reshape(-1), owner * PLACES + place, values)
        unfinished = signatures[pending].max(axis=1) >= np.uint64((rank + 1) << 56) if rank < PLACES - 1 else []
        if not np.any(unfinished):
            break
        if not np.all(unfinished):
            pending = pending[unfinished]
            still = np.zeros(len(sets), dtype=bool)
            still[pending] = True
            still = still[owner]
            shingles, owner, place, step = shingles[still], owner[still], place[still], step[still]
        place = (place + step) % PLACES
    return signatures


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    parts = signatures.reshape(len(signatures), BANDS, PLACES // BANDS)
    keys = np.broadcast_to(mix(np.arange(BANDS, dtype=np.uint64), 1), parts.shape[:2])
    for at in range(parts.shape[2]):
        keys = mix(keys ^ parts[:, :, at], at)
    return keys.view(np.int64)


def _set_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums that tell shingle sets apart."""
    sums = [(mix(own, 200).sum(dtype=np.uint64), mix(own, 201).sum(dtype=np.uint64)) for own in sets]
    return tuple(np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64).T)


def _sign_batches(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").fill_null("")
        for start, stop in text_slices(texts):
            sets = shingle_sets(hash_words(texts[start:stop], lower_case=True), words)
            full = [at for at, own in enumerate(sets) if len(own)]
            bands, marks = [None] * len(sets), [None] * len(sets)
            if full:
                signatures = super_min_hash([sets[at] for at in full])
                for at, keys, own in zip(full, _band_keys(signatures), signatures, strict=True):
                    bands[at], marks[at] = keys, (own & np.uint64(255)).astype(np.uint8).tobytes()
            key, other = _set_keys(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[start:stop],
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array(key, pa.int64()),
                    pa.array(other, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(marks, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "key", "other_key", "bands", "marks"],
            )


def _set_batches(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            sets = shingle_sets(hash_words(batch.column("text")[start:stop], lower_case=True), words)
            key, other = _set_keys(sets)
            fits = (key == batch.column("key")[start:stop].to_numpy()) & (
                other == batch.column("other_key")[start:stop].to_numpy()
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("node")[start:stop], pa.array([own.tobytes() for own in sets], pa.binary())],
                names=["node", "shingles"],
            ).filter(pa.array(fits))


def _linked_batches(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            one, two = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([one, two]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links_across(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between groups that one band holds: one for any two groups it can join.

    Two texts are compared in the first band that they share, told by the whole band
    keys, as they meet nowhere else. Texts outside the largest group meet all others,
    the likeliest first, until their groups are joined.
    """
    members = members.drop_duplicates("node")
    marks = np.frombuffer(b"".join(members["marks"]), np.uint8).reshape(len(members), PLACES)
    bands = np.stack(members["bands"].to_numpy())
    own_band = int(np.argmax(bands[0] == members["band"].iloc[0]))
    sets = [np.frombuffer(own, np.uint64) for own in members["shingles"]]
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    node = members["node"].to_numpy()
    group = np.unique(members["component"], return_inverse=True)[1]
    largest = np.bincount(group).argmax()
    links = []
    for at in np.flatnonzero(group != largest):
        alike = (marks == marks[at]).mean(axis=1)
        first_here = np.argmax(bands == bands[at], axis=1) == own_band
        waiting = np.flatnonzero((group != group[at]) & first_here & (alike >= HOPELESS))
        waiting = waiting[np.argsort(-alike[waiting], kind="stable")]
        while len(waiting):
            some, waiting = waiting[:COMPARED], waiting[COMPARED:]
            shingles = np.concatenate([sets[other] for other in some])
            place = np.minimum(np.searchsorted(sets[at], shingles), sizes[at] - 1)
            starts = np.cumsum(sizes[some]) - sizes[some]
            shared = np.add.reduceat((sets[at][place] == shingles).astype(np.int64), starts)
            for other in some[100 * shared >= percent * (sizes[at] + sizes[some] - shared)]:
                if group[other] != group[at]:
                    links.append((max(node[at], node[other]), min(node[at], node[other])))
                    group[group == group[other]] = group[at]
            waiting = waiting[group[waiting] != group[at]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


class NearDuplicates:
    """The steps of the search, over texts that are distinct as shingle sets.

    ``texts`` has a ``node`` number for every distinct set and one document that
    has it; every further table speaks of nodes.
    """

    def __init__(self, docs: DataFrame, words: int, percent: int):
        self.docs, self.words, self.percent = docs.select("doc_id", "text"), words, percent
        doc_id = docs.schema["doc_id"].dataType.simpleString()
        self.signed = stage(
            self.docs.mapInArrow(
                partial(_sign_batches, words=words),
                f"doc_id {doc_id}, n_shingles long, key long, other_key long, bands array<long>, marks binary",
            ),
            "signatures",
        )
        distinct = (
            self.signed.where("n_shingles > 0")
            .groupBy("key", "other_key")
            .agg(F.min("doc_id").alias("doc_id"), *(F.first(own).alias(own) for own in ("n_shingles", "bands", "marks")))
        )
        self.texts = stage(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct_texts")

    def shared_bands(self) -> DataFrame:
        """``band``, ``node`` and the band's lowest node ``hub``, of bands with several texts."""
        members = self.texts.select("node", F.explode("bands").alias("band"))
        shared = members.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
        # Stored first: a task then holds either the counts or the join, and a hot band can be split.
        return stage(members.join(stage(shared, "band_sizes"), "band"), "shared_bands")

    def shingles_of(self, nodes: DataFrame) -> DataFrame:
        """``node`` and its ``shingles``, worked out anew from one document that has them."""
        asked = self.texts.join(nodes.distinct(), "node", "left_semi").select("doc_id", "node", "key", "other_key")
        found = self.docs.where("text is not null").join(hint_small(stage(asked, "asked")), "doc_id")
        sets = found.mapInArrow(partial(_set_batches, words=self.words), "node long, shingles binary")
        return stage(sets, "shingles").dropDuplicates(["node"])

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose full shingle sets are similar enough."""
        pairs = stage(pairs.distinct(), "candidate_pairs")
        sets = self.shingles_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
        compared = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a").join(
            sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"
        )
        return stage(compared.mapInArrow(partial(_linked_batches, percent=self.percent), "b long, a long"), "linked")

    def links_across(self, shared: DataFrame, groups: DataFrame) -> DataFrame:
        """Links that join groups with each other, from bands that hold texts of several.

        Bands of two are settled by their hub. In larger ones, texts outside the band's
        largest group meet all others; those inside it need not meet each other. Both
        are dealt into blocks of bounded size, and only joining links leave a task.
        """
        members = (
            shared.where("size > 2")
            .join(groups, "node", "left")
            .join(self.texts.select("node", "n_shingles"), "node")
            .select("band", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
        )
        parts = members.groupBy("band", "component").agg(
            F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles")
        )
        blocks = lambda texts, shingles: F.ceil(F.greatest(texts / BLOCK_TEXTS, shingles / BLOCK_SHINGLES))
        largest = F.max(F.struct("texts", "shingles", "component"))
        mixed = (
            parts.groupBy("band")
            .agg(largest.alias("top"), F.sum("texts").alias("texts"), F.sum("shingles").alias("shingles"))
            .where(F.col("texts") > F.col("top.texts"))
            .select(
                "band",
                F.col("top.component").alias("top"),
                blocks(F.col("top.texts"), F.col("top.shingles")).alias("top_blocks"),
                blocks(F.col("texts") - F.col("top.texts"), F.col("shingles") - F.col("top.shingles")).alias("blocks"),
            )
        )
        members = stage(members.join(stage(mixed, "mixed"), "band"), "mixed_bands")
        compared = members.drop("n_shingles").join(self.texts.select("node", "bands", "marks"), "node").join(
            self.shingles_of(members.select("node")), "node"
        )
        # Blocks of the largest group are numbered after the others and meet only those.
        inside, spread = F.col("component") == F.col("top"), F.xxhash64("node")
        block = F.when(inside, F.col("blocks") + F.pmod(spread, "top_blocks")).otherwise(F.pmod(spread, "blocks"))
        met = F.when(inside, F.col("blocks")).otherwise(F.col("blocks") + F.col("top_blocks"))
        dealt = (
            compared.withColumn("block", block)
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
            # Texts of one block meet each other wherever it meets another block.
            .where("block <> with")
            .withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
        )
        percent = self.percent

        def compare(members: pd.DataFrame) -> pd.DataFrame:
            return _links_across(members, percent)

        columns = ["band", "low", "high", "node", "component", "bands", "marks", "shingles"]
        links = dealt.select(columns).groupBy("band", "low", "high").applyInPandas(compare, "a long, b long")
        return stage(links, "links_across")

    def groups(self) -> DataFrame:
        """``node`` and ``component``, the lowest node of its group, of every linked node."""
        shared = self.shared_bands()
        links = self.confirmed(shared.where("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b")))
        groups = components(links)
        more = self.links_across(shared, groups)
        return groups if more.isEmpty() else components(links.unionByName(more))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Texts are linked when at least ``percent`` per cent of their ``words``-word
    shingles (ASCII lower case) are common. ``component_id`` is the smallest
    ``doc_id`` that links lead to, and ``kept`` marks the document that has it. A
    text with fewer words is one shingle; a null or empty text has none and is
    linked with nothing. An empty table gives no rows. Rows without an id take part and are kept on their own
    account only when no row with an id is linked to them.
    """
    search = NearDuplicates(docs, words, percent)
    placed = search.texts.join(search.groups(), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    first = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(first, "component").select("key", "other_key", F.col("component_id"))
    result = search.signed.select("doc_id", "n_shingles", "key", "other_key").join(named, ["key", "other_key"], "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates, all columns unchanged.

    Texts without words, rows without an id and ids of which any row is kept stay.
    """
    found = near_duplicates(docs, words, percent).where("doc_id is not null")
    dropped = found.groupBy(F.col("doc_id").alias("dropped_id")).agg(F.bool_or("kept").alias("kept")).where("not kept")
    dropped = hint_small(stage(dropped.select("dropped_id"), "near_duplicates"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on two-word shingles."""
    return near_duplicates(read_documents(spark, folder), words=2)
