"""Repair conversations with the cheapest edits.

A conversation should be an optional system message, then turns of user and
assistant one after the other, ending with the assistant. Rows can be kept, given
another role, deleted, or inserted. The cheapest edits are a shortest path over
the lattice of (rows read, last role put out), which a bidirectional Dijkstra
search finds.

Long conversations are cut into segments, which are searched in parallel for every
role before and after them, and put together again. Only one character a row is
ever gathered for a whole conversation, never its texts.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genrecast.session import checkpoint_root

#: Turns of a segment.
SEGMENT = 256
#: Roles, by initial, that may follow the last one put out; none at the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: A conversation may end with nothing put out, or with the assistant.
ENDS = ("", "a")
ROLES = {"s": "system", "u": "user", "a": "assistant"}
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Marks of a row: must be deleted, was cut off, or neither.
BLANK, DUPLICATE, CUT, FINE = "b", "d", "t", "-"

Node = tuple[int, str]


def edits_from(node: Node, roles: str, marks: str) -> Iterator[tuple[int, str, Node]]:
    """(cost, initial of the edit, next node) of each edit at a node."""
    row, last = node
    for role in FOLLOWS[last]:
        if role != "s":
            yield INSERT, "I", (row, role)
    if row < len(roles):
        yield DELETE, "D", (row + 1, last)
        if marks[row] not in (BLANK, DUPLICATE):
            extra = TRUNCATED if marks[row] == CUT else 0
            for role in FOLLOWS[last]:
                if role == roles[row]:
                    yield extra, "K", (row + 1, role)
                elif role != "s":
                    yield REROLE + extra, "R", (row + 1, role)


def edits_to(node: Node, roles: str, marks: str) -> Iterator[tuple[int, str, Node]]:
    """The same edits, found from the node that they lead to."""
    row, last = node
    before = [(row, role) for role in FOLLOWS] + [(row - 1, role) for role in FOLLOWS if row]
    for earlier in before:
        for cost, edit, to in edits_from(earlier, roles, marks):
            if to == node:
                yield cost, edit, earlier


@lru_cache(maxsize=50_000)
def cheapest(roles: str, marks: str, start: str, ends: tuple[str, ...]) -> tuple[int, str] | None:
    """Cost and audit (the edits' initials) of the cheapest edits that lead from
    the last role before these rows to one of the last roles after them; of
    equally cheap ones those with the least audit. None if there are none.

    Both searches settle nodes by cost, then in the order in which rows are read,
    so that a node's least audit is known when it is settled. They go on until no
    path through unsettled nodes can be as cheap as the best crossing.
    """
    sides = []
    for forward, sources in ((True, [(0, start)]), (False, [(len(roles), end) for end in ends])):
        labels = {node: (0, "") for node in sources}
        heap = [(0, node[0] if forward else -node[0], node[1]) for node in sources]
        heapq.heapify(heap)
        sides.append((forward, heap, labels, {}))
    best = (0, "") if not roles and start in ends else None
    while sides[0][1] and sides[1][1] and (best is None or sides[0][1][0][0] + sides[1][1][0][0] <= best[0]):
        side = 0 if sides[0][1][0][0] <= sides[1][1][0][0] else 1
        forward, heap, labels, settled = sides[side]
        across = sides[1 - side][3]
        cost, row, last = heapq.heappop(heap)
        node = (row if forward else -row, last)
        if node in settled:
            continue
        settled[node] = labels[node]
        audit = labels[node][1]
        for more, edit, to in (edits_from if forward else edits_to)(node, roles, marks):
            label = (cost + more, audit + edit if forward else edit + audit)
            if to in across:
                other = across[to]
                whole = (label[0] + other[0], label[1] + other[1] if forward else other[1] + label[1])
                best = whole if best is None else min(best, whole)
            if to not in settled and (to not in labels or label < labels[to]):
                labels[to] = label
                heapq.heappush(heap, (label[0], to[0] if forward else -to[0], to[1]))
    return best


def join_segments(segments: list[dict]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost and audit of a whole conversation, and per segment the role before it
    and its edits. ``paths`` of a segment has (start, end, cost, audit)."""
    best = {"": (0, "", ())}
    for segment in segments:
        longer = {}
        for path in segment["paths"]:
            if path["start"] in best:
                cost, audit, steps = best[path["start"]]
                found = (cost + path["cost"], audit + path["audit"], (*steps, (path["start"], path["audit"])))
                longer[path["end"]] = min(found, longer.get(path["end"], found))
        best = longer
    cost, audit, steps = min(best[end] for end in ENDS if end in best)
    return cost, audit, list(steps)


def edits_by_row(roles: str, last: str, audit: str) -> list[str]:
    """What to put out at each row, a letter each: k the row itself, u or a the
    row with that role, U or A an empty message of that role; nothing for a
    deleted row. What is inserted after the last row stands with it."""
    rows, row, waiting = [""] * len(roles), 0, ""
    for edit in audit:
        if edit == "D":
            rows[row], waiting, row = waiting, "", row + 1
            continue
        role = roles[row] if edit == "K" else FOLLOWS[last].strip("s")
        last = role
        if edit == "I":
            waiting += role.upper()
        else:
            rows[row], waiting, row = waiting + ("k" if edit == "K" else role), "", row + 1
    rows[-1] += waiting
    return rows


_PATHS = "array<struct<start:string,end:string,cost:long,audit:string>>"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the paths through each segment."""
    for batch in batches:
        paths = []
        for row in batch.select(["roles", "marks", "is_first", "is_last"]).to_pylist():
            starts = ("",) if row["is_first"] else tuple(FOLLOWS)
            found = []
            for start in starts:
                for end in ENDS if row["is_last"] else tuple(FOLLOWS):
                    path = cheapest(row["roles"], row["marks"], start, (end,))
                    if path is not None:
                        found.append({"start": start, "end": end, "cost": path[0], "audit": path[1]})
            paths.append(found)
        kind = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, kind)], [*batch.schema.names, "paths"])


_DECISION = "cost long, audit string, illegal long, edits array<struct<segment:long,rows:array<string>>>"


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the edits of each conversation from the paths of its segments."""
    for batch in batches:
        out = {"cost": [], "audit": [], "illegal": [], "edits": []}
        for segments in batch.column("segments").to_pylist():
            cost, audit, steps = join_segments(segments)
            roles = "".join(segment["roles"] for segment in segments)
            out["cost"].append(cost)
            out["audit"].append(audit)
            out["illegal"].append(sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:])))
            out["edits"].append([
                {"segment": segment["segment"], "rows": edits_by_row(segment["roles"], last, part)}
                for segment, (last, part) in zip(segments, steps)
            ])
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.struct([("segment", pa.int64()), ("rows", pa.list_(pa.string()))]))]
        rest = batch.drop_columns(["segments"])
        new = [pa.array(column, kind) for column, kind in zip(out.values(), kinds)]
        yield pa.RecordBatch.from_arrays([*rest.columns, *new], [*rest.schema.names, *out])


def placed_rows(rows: DataFrame) -> DataFrame:
    """Rows by segment, with their place in it: by turn, nulls first, then by
    role and text."""
    # A struct is never null, so that rows without id stay together in joins.
    rows = rows.select(
        F.struct("conv_id").alias("key"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-(1 << 62))).cast("long").alias("segment"),
    )
    order = Window.partitionBy("key", "segment").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.withColumn("place", F.row_number().over(order))


def fault(text: Column, seen: Column) -> Column:
    """The first fault of a row: blank, seen before, or without a final mark."""
    last = F.substring(F.regexp_replace(text, r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    return F.when(last == "", BLANK).when(seen, DUPLICATE).when(~last.isin(".", "!", "?"), CUT).otherwise(FINE)


def plan_repairs(placed: DataFrame) -> DataFrame:
    """Per conversation: faults, cost, audit and the edits of each row.

    Written to the checkpoint folder, as both the report and the repaired rows
    are made from it.
    """
    initial = F.substring("role", 1, 1)
    rows = placed.select(
        "key", "segment", "place", "turn", F.when(initial.isin(*ROLES), initial).otherwise("?").alias("role"),
        fault(F.col("text"), F.lit(False)).alias("mark"),
        F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)).alias("digest"),
    )
    earlier = Window.partitionBy("key", "digest").orderBy("segment", "place")
    seen = (F.row_number().over(earlier) > 1) & (F.col("mark") != BLANK)
    rows = rows.withColumn("mark", F.when(seen, DUPLICATE).otherwise(F.col("mark")))
    listed = F.array_sort(F.collect_list(F.struct("place", "role", "mark")))
    segments = rows.groupBy("key", "segment").agg(
        listed.alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("n_turns")
    )
    own = Window.partitionBy("key")
    segments = segments.select(
        "key", "segment", "low", "high", "n_turns",
        *[F.array_join(F.transform("rows", lambda row: row[name]), "").alias(f"{name}s") for name in ("role", "mark")],
        (F.col("segment") == F.min("segment").over(own)).alias("is_first"),
        (F.col("segment") == F.max("segment").over(own)).alias("is_last"),
    ).repartition("key", "segment")
    searched = segments.mapInArrow(_search, _with(segments, f"paths {_PATHS}"))
    many = {name: F.sum(F.length("marks") - F.length(F.replace("marks", F.lit(mark), F.lit("")))).alias(name)
            for name, mark in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT))}
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("n_turns"), F.lit(0)).cast("long")
    whole = searched.groupBy("key").agg(
        gaps.alias("gaps"), *many.values(), F.array_sort(F.collect_list(F.struct("segment", "roles", "paths"))).alias("segments")
    )
    checkpoint_root(placed.sparkSession)
    return whole.mapInArrow(_decide, _with(whole.drop("segments"), _DECISION)).checkpoint()


def _with(rows: DataFrame, more: str) -> str:
    return ", ".join([*(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema), more])


def repaired_rows(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows after repair: (key, segment, place, turn, role, text). Inserted
    ones have no text and the turn of the row that they stand with."""
    edits = plan.select("key", F.inline("edits")).withColumnRenamed("rows", "edits")
    rows = placed.join(edits, ["key", "segment"]).withColumn("edits", F.get("edits", F.col("place") - 1))
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    return rows.where(F.col("edits") != "").select("*", F.posexplode(F.split("edits", "")).alias("nth", "edit")).select(
        "key", "segment", F.struct("place", "nth").alias("place"), "turn", role.alias("role"),
        F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text")).alias("text"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines of each conversation; rows come in order."""
    key, digest, keys, found = None, None, [], []
    for batch in batches:
        for one, line in zip(batch.column("key").to_pylist(), batch.column("line").to_pylist()):
            if digest is None or one != key:
                if digest is not None:
                    keys.append(key)
                    found.append(digest.hexdigest())
                key, digest = one, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field("key").type), pa.array(found, pa.string())], ["key", "digest"])
        keys, found, kind = [], [], batch.schema.field("key").type
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([digest.hexdigest()])], ["key", "digest"])


def repair(rows: DataFrame) -> DataFrame:
    """The repaired conversations, a row per message: (conv_id, turn, role, text).

    ``rows`` has (conv_id, turn, role, text); other columns are ignored. A null
    role or text counts as one space, and rows without ``conv_id`` are one
    conversation. Blank rows and repeated messages are deleted. ``segment`` and
    ``place`` tell the order of a conversation's messages.
    """
    placed = placed_rows(rows)
    return repaired_rows(placed, plan_repairs(placed)).select("key.conv_id", "segment", "place", "turn", "role", "text")


def report(rows: DataFrame) -> DataFrame:
    """Faults and repair of each conversation: (conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit, repaired_sha256).

    Takes rows as :func:`repair` does. The checksum is of the repaired messages
    as ``role:text`` lines. It is the one step that reads a conversation in a
    single task, message by message, as SHA-256 allows no other way.
    """
    placed = placed_rows(rows)
    plan = plan_repairs(placed)
    lines = repaired_rows(placed, plan).select("key", "segment", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("key").sortWithinPartitions("key", "segment", "place").select("key", "line")
    digests = lines.mapInArrow(_digests, f"key {lines.schema['key'].dataType.simpleString()}, digest string")
    return plan.join(digests, "key", "left").select(
        "key.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
