from collections import Counter


def bag(df, columns=None):
    """Rows of a DataFrame as a multiset of tuples."""
    columns = columns or df.columns
    return Counter(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
