"""Repairing the structure of conversations by weighted CYK interval parsing.

A sound conversation has the role initials ``(s?(ua)+)?``: an optional system turn, then user and assistant in turn.
Turns may be kept, given another role, deleted or inserted, each at a cost, and the cheapest repair is a parse of the
turns by a grammar in Chomsky normal form. Its non-terminals ``[p, q]`` say "leads from state p to state q" of that
pattern; its rules are ``[p, q] -> [p, r] [r, q]``, a turn with its edits, and insertions. A cell of the chart holds the
least (cost, audit) of a span for each non-terminal, the audit being the initials of the edits.

The rules hold for every r, so all ways to split a span give the same cell, and one is enough. Spans are
joined in pairs, the short ones first, which takes time in proportion to the turns. A long conversation is cut where
Spark's range partitioning cuts it: each task parses its stretch, and the cells of the stretches are joined last.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: What each role initial does to the states start, after system, after user, after assistant.
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
STATES, FINAL = range(4), (0, 3)
ROLES = {"u": "user", "a": "assistant"}
INITIALS = "sua"
#: Cells of spans up to so many turns are remembered by a worker.
REMEMBERED_SPAN = 8
WORD, SOUND_END = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"
#: Rows that a task holds at once.
HANDED_ON = 1000
Cells = tuple[tuple[tuple[int, str] | None, ...], ...]


def join_cells(left: Cells, right: Cells) -> Cells:
    """The cells of two spans in a row. Of equal costs the least audit wins, which is decided where two audits first differ."""
    return tuple(
        tuple(min(((a[0] + b[0], a[1] + b[1]) for r in STATES if (a := left[p][r]) and (b := right[r][q])), default=None) for q in STATES)
        for p in STATES
    )


def _cells(found: dict[tuple[int, int], tuple[int, str]]) -> Cells:
    return tuple(tuple(found.get((p, q)) for q in STATES) for p in STATES)


@cache
def insertions() -> Cells:
    """The cells of an empty span: turns inserted one after another, closed under joining."""
    own = {(p, p): (0, "") for p in STATES}
    once = _cells(own | {(p, q): (INSERT, "I") for role in ROLES for p, q in STEPS[role].items()})
    twice = join_cells(once, once)
    return join_cells(twice, twice)


@cache
def turn_cells(code: str) -> Cells:
    """The cells of one turn: its role initial (``-`` for any other), then ``d`` if it must go, ``t`` if it is cut off, or ``.``."""
    role, fault = code
    found = {(p, p): (DELETE, "D") for p in STATES}
    if fault != "d":
        more = CUT_OFF if fault == "t" else 0
        found |= {(p, q): (REROLE + more, "R") for to in ROLES for p, q in STEPS[to].items()}
        found |= {(p, q): (KEEP + more, "K") for p, q in STEPS.get(role, {}).items()}
    return join_cells(join_cells(insertions(), _cells(found)), insertions())


@lru_cache(1 << 16)
def _short_span(codes: str) -> Cells:
    half = len(codes) // 4 * 2
    return turn_cells(codes) if len(codes) == 2 else join_cells(_short_span(codes[:half]), _short_span(codes[half:]))


def join_spans(spans: list[Cells]) -> Cells:
    """The cells of all spans together: neighbours are joined until one span is left."""
    while len(spans) > 1:
        spans = [join_cells(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0] if spans else insertions()


def parse(codes: str) -> Cells:
    """The chart's cells for a span of turns, two characters each."""
    step = 2 * REMEMBERED_SPAN
    return join_spans([_short_span(codes[i : i + step]) for i in range(0, len(codes), step)])


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of the best repair of a whole conversation."""
    return min(cells[0][q] for q in FINAL if cells[0][q])


def replay(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """The (role, text, edit) that an audit leaves of a conversation's turns."""
    state = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if state == 2 else "u"]
        state = STEPS[role[0]][state]
        yield role, text, edit


# -- Spark ---------------------------------------------------------------------------------

_COUNTS = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal")]
_STRETCH = pa.schema(
    [("conv_id", pa.int64()), ("stretch", pa.int32()), *_COUNTS, ("ends", pa.string()), ("turns", pa.int64()), ("first_turn", pa.int64())]
    + [("last_turn", pa.int64()), ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string()))]
)
REPAIR = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), *_COUNTS, ("cost", pa.int64()), ("audit", pa.string())])
TURN = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), *((name, pa.string()) for name in ("role", "text", "edit"))])


def _named(turns: DataFrame) -> DataFrame:
    """The turns with one blank for a null role or text, and a digest that names role and text together."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), digest.alias("digest"))


def _marks(named: DataFrame) -> DataFrame:
    """What the parser needs of the turns, without their texts. Equal turns are one mark with their number."""
    fault = F.when(~F.col("text").rlike(WORD), "b").when(~F.col("text").rlike(SOUND_END), "t").otherwise(".")
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin(*INITIALS), initial).otherwise("-"), fault)
    marks = named.groupBy("conv_id", "turn", "digest", code.alias("code")).agg(F.count("*").alias("copies"))
    said = marks.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1")
    again = F.coalesce(~F.col("first.turn").eqNullSafe(F.col("turn")), F.lit(False)) & F.col("first").isNotNull()
    return marks.join(said, ["conv_id", "digest"], "left").select("conv_id", "turn", "digest", "code", "copies", again.alias("again"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for first in range(0, batch.num_rows, HANDED_ON):
            yield from batch.slice(first, HANDED_ON).to_pylist()


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, HANDED_ON)):
        yield pa.RecordBatch.from_pylist(held, schema)


def _illegal(initials: str) -> int:
    return sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def _parse_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation that a task holds some of, with the chart's cells for its stretch."""
    part = TaskContext.get().partitionId()

    def stretch(conv_id: int, marks: Iterator[dict]) -> dict:
        codes, faults, turns, first, last = [], Counter(), 0, None, None
        for mark in marks:
            initial, fault = mark["code"]
            own = "d" if mark["again"] and fault != "b" else fault
            more = "b" if fault == "b" else "d"
            faults.update({own: 1, more: mark["copies"] - 1} if own != more else {own: mark["copies"]})
            codes.append(initial + ("d" if own == "b" else own) + (initial + "d") * (mark["copies"] - 1))
            if mark["turn"] is not None and mark["turn"] != last:
                last, turns = mark["turn"], turns + 1
                first = last if first is None else first
        codes = "".join(codes)
        cells = [cell or (None, None) for row in parse(codes) for cell in row]
        return {
            "conv_id": conv_id, "stretch": part, "blank": faults["b"], "duplicate": faults["d"], "truncated": faults["t"], "illegal": _illegal(codes[::2]),
            "ends": codes[0] + codes[-2], "turns": turns, "first_turn": first, "last_turn": last, "costs": [c for c, _ in cells], "audits": [a for _, a in cells],
        }

    return _in_batches((stretch(*own) for own in groupby(_rows(batches), itemgetter("conv_id"))), _STRETCH)


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def joined(conv_id: int, stretches: Iterator[dict]) -> dict:
        out, spans, ends, first, last, turns = Counter(), [], "", None, None, 0
        for own in stretches:
            cells = [None if cost is None else (cost, audit) for cost, audit in zip(own["costs"], own["audits"])]
            spans.append(tuple(tuple(cells[4 * p : 4 * p + 4]) for p in STATES))
            out.update({name: own[name] for name in ("blank", "duplicate", "truncated", "illegal")})
            out["illegal"] += _illegal(ends[-1:] + own["ends"][0])
            turns += own["turns"] - (last is not None and own["first_turn"] == last)
            ends, first = own["ends"], own["first_turn"] if first is None else first
            last = own["last_turn"] if own["last_turn"] is not None else last
        cost, audit = cheapest(join_spans(spans))
        return {"conv_id": conv_id, "gaps": 0 if first is None else last - first + 1 - turns, **out, "cost": cost, "audit": audit}

    return _in_batches((joined(*own) for own in groupby(_rows(batches), itemgetter("conv_id"))), REPAIR)


def repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts turn numbers missing between the first and last, ``illegal`` neighbours whose roles may not follow each
    other. A turn counts for its first fault: ``blank``, ``duplicate`` (role and text were there before) or ``truncated`` (no
    end mark). ``audit`` has an initial for each edit: Keep, Rerole, Delete, Insert. A null role or text is one blank. Turns are
    ordered by number, nulls first, then by a digest of role and text. Rows without conv_id are one conversation.
    """
    order = ["conv_id", "turn", "digest"]
    marks = _marks(_named(turns))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = marks.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_parse_stretches, from_arrow_schema(_STRETCH))
    return stretches.repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInArrow(_join_stretches, from_arrow_schema(REPAIR))


def _walk(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's repair followed by its turns in order. A conversation streams through one task, a batch at a time."""
    repair = F.struct(*(F.col(c) for c in found.columns))
    named = _named(turns).select("conv_id", F.lit(None).cast(found.select(repair.alias("r")).schema["r"].dataType).alias("repair"), "turn", "role", "text", "digest")
    heads = found.select("conv_id", repair.alias("repair"), *(F.lit(None).cast(t).alias(c) for c, t in named.dtypes[2:]))
    both = heads.union(named).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("repair").isNull(), "turn", "digest").select("conv_id", "repair", "role", "text")


def _replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    for _, rows in groupby(_rows(batches), itemgetter("conv_id")):
        repair = next(rows)["repair"]
        yield repair, replay(repair["audit"], ((r["role"], r["text"]) for r in rows))


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after the repairs that :func:`repairs` found, numbered from 0, with the edit that made each."""

    def run(batches):
        rows = ({"conv_id": repair["conv_id"], "position": k, "role": role, "text": text, "edit": edit} for repair, left in _replayed(batches) for k, (role, text, edit) in enumerate(left))
        return _in_batches(rows, TURN)

    return _walk(turns, found).mapInArrow(run, from_arrow_schema(TURN))


def repair_digests(turns: DataFrame) -> DataFrame:
    """:func:`repairs` with ``repaired_sha256``: the SHA-256 of the repaired ``role:text`` lines."""

    def digest(repair: dict, left: Iterator[tuple[str, str, str]]) -> dict:
        sha = hashlib.sha256()
        for k, (role, text, _) in enumerate(left):
            sha.update(f"{chr(10) if k else ''}{role}:{text}".encode())
        return {**repair, "repaired_sha256": sha.hexdigest()}

    schema = REPAIR.append(pa.field("repaired_sha256", pa.string()))
    return _walk(turns, repairs(turns)).mapInArrow(lambda batches: _in_batches((digest(*own) for own in _replayed(batches)), schema), from_arrow_schema(schema))
