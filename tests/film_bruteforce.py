"""Row-by-row Python statement of the film shredding rules, used to check the Spark jobs."""

from __future__ import annotations

import ast
import json
import re

import pyarrow.parquet as pq

_INT = re.compile(r"^\s*[+-]?\d+\s*$")
INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse(text):
    if not isinstance(text, str) or not text.strip():
        return None
    t = text.strip()
    try:
        return json.loads(t)
    except ValueError:
        try:
            return ast.literal_eval(t)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None


def int_text(text, bounds=INT32):
    if isinstance(text, str) and _INT.match(text):
        v = int(text.strip())
        return v if bounds[0] <= v <= bounds[1] else None
    return None


def as_int(v, bounds=INT32):
    if isinstance(v, float) and v.is_integer():
        v = int(v)
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if bounds[0] <= v <= bounds[1] else None


def as_str(v):
    return v if isinstance(v, str) else None


def objects(value):
    if not isinstance(value, list):
        return []
    return [e for e in value if isinstance(e, dict)]


def collections(meta):
    out = set()
    for r in meta:
        o = parse(r["belongs_to_collection"])
        if isinstance(o, dict) and as_int(o.get("id")) is not None:
            out.add((as_int(o.get("id")), as_str(o.get("name")), as_str(o.get("poster_path")), as_str(o.get("backdrop_path"))))
    return sorted(out, key=str)


def movie_collection(meta):
    out = []
    for r in meta:
        o = parse(r["belongs_to_collection"])
        if isinstance(o, dict) and as_int(o.get("id")) is not None:
            out.append((int_text(r["id"]), as_int(o.get("id"))))
    return out


def companies(meta, bridge):
    out = [] if bridge else set()
    for r in meta:
        for e in objects(parse(r["production_companies"])):
            if bridge:
                out.append((int_text(r["id"]), as_int(e.get("id"))))
            else:
                out.add((as_int(e.get("id")), as_str(e.get("name"))))
    return out if bridge else list(out)


def coded(meta, col, code, bridge):
    out = [] if bridge else set()
    for r in meta:
        for e in objects(parse(r[col])):
            c = as_str(e.get(code))
            if c is None:
                continue
            if bridge:
                out.append((int_text(r["id"]), c))
            else:
                out.add((c, as_str(e.get("name"))))
    return out if bridge else list(out)


def genre_elements(meta):
    out = []
    for r in meta:
        g = r["genres"]
        if not isinstance(g, str) or not g.strip().startswith("["):
            continue
        for e in objects(parse(g)):
            gid = as_int(e.get("id"), INT64)
            if gid is not None:
                out.append((gid, int_text(r["id"], INT64), as_str(e.get("name"))))
    return out


def genre_ids(meta):
    return sorted({g for g, _, _ in genre_elements(meta)})


def movie_genre(meta):
    return [(g, m) for g, m, _ in genre_elements(meta)]


def keywords(kw, bridge):
    out = set()
    for r in kw:
        for e in objects(parse(r["keywords"])):
            if bridge:
                out.add((int_text(r["id"]), as_int(e.get("id"))))
            else:
                out.add((as_int(e.get("id")), as_str(e.get("name"))))
    return list(out)


def cast(credits):
    out = []
    for r in credits:
        for e in objects(parse(r["cast"])):
            out.append((int_text(r["id"]), as_int(e.get("cast_id"), INT64), as_str(e.get("character")),
                        as_str(e.get("credit_id")), as_int(e.get("gender"), INT64), as_int(e.get("id"), INT64),
                        as_str(e.get("name")), as_int(e.get("order"), INT64), as_str(e.get("profile_path"))))
    return out


def crew(credits):
    out = []
    for r in credits:
        for e in objects(parse(r["crew"])):
            out.append((int_text(r["id"]), as_str(e.get("credit_id")), as_str(e.get("department")),
                        as_int(e.get("gender"), INT64), as_int(e.get("id"), INT64), as_str(e.get("job")),
                        as_str(e.get("name")), as_str(e.get("profile_path"))))
    return out
