"""Order-insensitive comparison of query results from Spark and DuckDB."""

import datetime as dt
import decimal
import math


def _norm(v, places=6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float, decimal.Decimal)) and not isinstance(x, bool):
            out.append((1, float(x)))
        elif isinstance(x, (dt.date, dt.datetime)):
            out.append((2, x.isoformat()))
        else:
            out.append((3, str(x)))
    return out


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_rows, duck_rows):
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in DuckDB: {only_b}")
