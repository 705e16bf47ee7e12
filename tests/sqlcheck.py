"""Helpers shared by the tests: DuckDB views over a table folder and row normalizing."""

import duckdb

PROJECT_TABLES = ["corpus_lines", "file_entries", "flow_log", "gps_log", "topic_messages", "watch_cases"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalize(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 4)
            elif isinstance(v, list):
                v = tuple(v)
            elif getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
