"""Order-free comparison of DataFrame rows in tests."""


def rows_of(df, ndigits=6):
    """Rows as sorted tuples with doubles rounded, for order-free comparison."""
    out = []
    for r in df.collect():
        out.append(tuple(round(v, ndigits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)
