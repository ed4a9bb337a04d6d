"""Decoding bare Avro datums into typed columns, inside the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.avro import functions as module

from rivulet.functions.avro import AvroField, avro_module_loaded, parse_record_schema, spark_type
from rivulet.operators.once import select_once

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _steps(fields: list[AvroField]) -> list[tuple[int, str]]:
    """Decode steps in datum order: a union's branch index, then its value."""
    steps = []
    for i, f in enumerate(fields):
        if f.null_branch is not None:
            steps.append((i, "branch"))
        steps.append((i, "value"))
    return steps


def _with_varint(work: DataFrame, carry: list[str], tag: str) -> DataFrame:
    """Add ``tag_n`` and ``tag_raw``: byte count and raw unsigned value of
    the varint at hex position ``_pos`` of ``_hex``.  Its ten possible bytes
    are read as two numbers of five, the second only if the varint goes on
    there; the first byte below 0x80 ends it.  Beyond the data every byte reads
    as 0xFF, so the count is 0 when no varint of at most ten bytes ends within
    the data."""
    five = "CAST(conv(rpad(substring(_hex, _pos + {}, 10), 10, 'F'), 16, 10) AS BIGINT)"
    goes_on = "rpad(substring(_hex, _pos + 8, 1), 1, 'F') >= '8'"
    work = select_once(work, carry, **{
        f"{tag}_head": F.expr(five.format(0)),
        f"{tag}_tail": F.expr(f"CASE WHEN {goes_on} THEN {five.format(10)} ELSE CAST(0 AS BIGINT) END")})
    octets = [f"(shiftright({tag}_{part}, {shift}) & 255)" for part in ("head", "tail") for shift in (32, 24, 16, 8, 0)]
    count = "CASE " + " ".join(f"WHEN {o} < 128 THEN {k + 1}" for k, o in enumerate(octets)) + " ELSE 0 END"
    terms = " | ".join(
        f"(CASE WHEN ({tag}_n) > {k} THEN shiftleft({o} & 127, {7 * k}) ELSE CAST(0 AS BIGINT) END)"
        for k, o in enumerate(octets)
    )
    parts = [f"{tag}_head", f"{tag}_tail"]
    work = select_once(work, [*carry, *parts], **{f"{tag}_n": F.expr(count)})
    return work.select(*carry, f"{tag}_n", F.expr(terms).alias(f"{tag}_raw"))


def _sql_type(kind: str) -> str:
    return {"string": "STRING", "int": "INT", "long": "BIGINT", "boolean": "BOOLEAN"}[kind]


def _unzigzag_sql(raw: str) -> str:
    return f"(shiftrightunsigned({raw}, 1) ^ -({raw} & 1))"


def _value_sql(kind: str, n: str, raw: str) -> tuple[str, str, str]:
    """(ok, value, advance in hex characters) of one non-null value whose
    leading varint has byte count ``n`` and raw value ``raw``."""
    if kind == "boolean":
        byte = "substring(_hex, _pos, 2)"
        return f"{byte} IN ('00', '01')", f"{byte} = '01'", "2"
    if kind in ("int", "long"):
        value = _unzigzag_sql(raw)
        ok = f"{n} > 0" + (f" AND {value} BETWEEN {INT32_MIN} AND {INT32_MAX}" if kind == "int" else "")
        return ok, value, f"2 * {n}"
    length = _unzigzag_sql(raw)
    fits = f"({n} > 0 AND {length} >= 0 AND {length} <= length(_hex))"
    size = f"CAST(CASE WHEN {fits} THEN {length} ELSE 0 END AS INT)"
    start = f"(_pos + 2 * {n})"
    text = f"CAST(unhex(substring(_hex, {start}, 2 * {size})) AS STRING)"
    ok = f"{fits} AND {start} + 2 * {size} - 1 <= length(_hex) AND coalesce(is_valid_utf8({text}), false)"
    return ok, text, f"2 * {n} + 2 * {size}"


def _decode_with_module(df: DataFrame, value: str, avsc: str, ok_col: str, keep: list[str]) -> DataFrame:
    """``decode_avro`` by Spark's own functions.  They read past what follows a
    datum, so a row counts only if its record encodes to the same bytes again."""
    fields = parse_record_schema(avsc)
    parsed = select_once(df, list(dict.fromkeys([*keep, value])), _record=module.from_avro(F.col(value), avsc, {"mode": "PERMISSIVE"}))
    same = F.coalesce(module.to_avro(F.col("_record"), avsc) == F.col(value), F.lit(False))
    checked = select_once(parsed, [*keep, "_record"], _same=same)
    return checked.select(*keep, *[F.when(F.col("_same"), F.col("_record")[f.name]).alias(f.name) for f in fields], F.col("_same").alias(ok_col))


def decode_avro(df: DataFrame, value_col: str, avsc: str, ok_col: str = "decode_ok", keep=None) -> DataFrame:
    """``keep`` columns (all when None) plus the fields of the bare Avro
    datum in ``value_col`` and ``ok_col``.

    A row decodes when its bytes hold exactly one datum with nothing left
    over, union indexes are 0 or 1, ints fit 32 bits and strings are valid
    UTF-8; otherwise every field is null and ``ok_col`` false.  Each decode
    step (a varint, then the value it announces) is a plain projection whose
    outputs pass through a one-row generator: every step is compiled with
    the rest of the stage, the plan grows linearly with the schema, and
    filters on the decoded fields cannot pull the decoding into themselves.
    The step expressions are written as SQL text, so building the plan takes a
    few calls per step.  Where Spark's own Avro module is loaded, it does the
    work instead.
    """
    fields = parse_record_schema(avsc)
    keep = list(df.columns) if keep is None else list(keep)
    if avro_module_loaded(df.sparkSession):
        return _decode_with_module(df, value_col, avsc, ok_col, keep)
    slots = [f"_f{i}" for i in range(len(fields))]
    work = select_once(
        df,
        keep,
        _hex=F.hex(F.col(value_col)),
        _pos=F.lit(1),
        _ok=F.col(value_col).isNotNull(),
        _take=F.lit(True),
        **{s: F.lit(None).cast(spark_type(f.kind)) for s, f in zip(slots, fields)},
    )
    carry = [*keep, "_hex", "_pos", "_ok", "_take", *slots]

    def advance(updates: dict[str, str]) -> DataFrame:
        return select_once(work, [c for c in carry if c not in updates],
                           **{k: F.expr(v) for k, v in updates.items()})

    for i, (fi, kind) in enumerate(_steps(fields)):
        f = fields[fi]
        n, raw = f"_s{i}_n", f"_s{i}_raw"
        if not (kind == "value" and f.kind == "boolean"):
            work = _with_varint(work, carry, f"_s{i}")
        if kind == "branch":
            index = _unzigzag_sql(raw)
            good = f"({n} > 0 AND {index} IN (0, 1))"
            work = advance({
                "_pos": f"_pos + 2 * {n}",
                "_ok": f"_ok AND {good}",
                "_take": f"_ok AND {good} AND {index} = {f.value_branch}",
            })
            continue
        ok, value, step = _value_sql(f.kind, n, raw)
        work = advance({
            "_pos": f"CASE WHEN _take THEN _pos + {step} ELSE _pos END",
            "_ok": f"_ok AND (NOT _take OR ({ok}))",
            "_take": "true",
            slots[fi]: f"CAST(CASE WHEN _take AND ({ok}) THEN {value} END AS {_sql_type(f.kind)})",
        })
    done = F.coalesce(F.expr("_ok AND _pos = length(_hex) + 1"), F.lit(False))
    return work.select(
        *keep,
        *[F.when(done, F.col(s)).alias(f.name) for s, f in zip(slots, fields)],
        done.alias(ok_col),
    )
