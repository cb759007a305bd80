"""Chats as training examples with one reply each.

Every assistant turn is an example: all turns before it are the context, and
only that reply is trained on. An example holds its whole text, so a chat of n
turns takes up to n * n / 2 turns of text; neighbours repeat each other and
compress well. Long chats are spelled out by several tasks.

A turn reads ``<|role|>text<|end|>``. In a text, ``<|`` becomes ``<\\|`` and
``<\\`` becomes ``<\\\\``, which keeps control strings out and can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END = "<|end|>"
_ROLE = re.compile(r"<\|((?:[^|\\]|\\.)*)\|>")

# A task spells out the examples of at most so many successive turns of a chat.
TURNS_PER_TASK = 256

# Rows returned at a time by the functions that stream over turns.
_ROWS = 1000


def escape(text: str) -> str:
    return re.sub(r"<(?=[\\|])", r"<\\", text)


def unescape(text: str) -> str:
    return text.replace("<\\", "<")


def format_turn(role: str, text: str) -> str:
    return f"<|{re.sub(r'([|\\])', r'\\\1', role)}|>{escape(text)}{END}"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted chat."""
    at = 0
    while at < len(formatted):
        role = _ROLE.match(formatted, at)
        end = formatted.index(END, role.end())
        yield re.sub(r"\\(.)", r"\1", role[1]), unescape(formatted[role.end() : end])
        at = end + len(END)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield from batch.slice(start, _ROWS).to_pylist()


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) >= _ROWS or size > 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def format_chats(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as one example for each assistant turn.

    Returns conv_id, ``place`` (the reply's among the chat's turns, from 0),
    ``formatted`` (the chat up to the reply's end), ``target_start`` and
    ``target_end`` (the reply's characters in it, its end mark included), and
    ``whole``: whether this is the whole chat. A chat that does not end with a
    reply has one row more, which is whole and has no target. Turns with equal
    numbers are ordered by role and text; repeated rows stay. A null role or
    text counts as empty; rows with a null conv_id form one chat.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, parts, before = None, [], ""
        for r in _rows(batches):
            if (r["conv_id"], r["part"]) != key:
                key, parts, before = (r["conv_id"], r["part"]), [], ""
            role = r["role"] or ""
            parts.append(format_turn(role, r["text"] or ""))
            reply = role == "assistant"
            if r["own"] and (reply or r["whole"]):
                before += "".join(parts)
                start = len(before) - len(parts[-1]) + parts[-1].index("|>") + 2
                parts = []
                yield r["conv_id"], r["place"], before, start if reply else None, len(before) if reply else None, r["whole"]

    names = ["conv_id", "place", "formatted", "target_start", "target_end", "whole"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
    schema = "conv_id long, place long, formatted string, target_start long, target_end long, whole boolean"
    chat = Window.partitionBy("conv_id")
    place = F.row_number().over(chat.orderBy("turn", "role", "text")).cast("long") - 1
    placed = turns.select("conv_id", "role", "text", place.alias("place"), F.count(F.lit(1)).over(chat).alias("n"))
    # A part of a chat needs all turns before it as well.
    part = lambda place: F.floor(place / TURNS_PER_TASK)
    dealt = placed.select(
        "conv_id", "place", "role", "text", (F.col("place") == F.col("n") - 1).alias("whole"),
        F.explode(F.sequence(part(F.col("place")), part(F.col("n") - 1))).alias("part"),
    ).withColumn("own", part(F.col("place")) == F.col("part"))
    dealt = dealt.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "place")
    return dealt.mapInArrow(lambda b: _batches(rows(b), names, types), schema)


def example_texts(formatted: DataFrame) -> DataFrame:
    """One row for each assistant turn: conv_id, place, ``context`` (all turns
    before the reply, and its opening mark) and ``reply`` (the trained part)."""
    start, end = F.col("target_start").cast("int"), F.col("target_end").cast("int")
    text = F.col("formatted")
    return formatted.where(start.isNotNull()).select(
        "conv_id", "place", text.substr(F.lit(1), start).alias("context"), text.substr(start + 1, end - start).alias("reply")
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What the examples say, parsed back: per conv_id the number of turns, a
    digest of all roles and texts, length and digest of the trained replies,
    and the length of the whole formatted chat."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        n_chars, replies = 0, hashlib.sha256()
        for r in _rows(batches):
            if r["reply"] is not None:
                reply = unescape(r["reply"].removesuffix(END))
                n_chars += len(reply)
                replies.update(reply.encode())
            if r["chat"] is not None:
                n_turns, turns = 0, hashlib.sha256()
                for role, text in parse_turns(r["chat"]):
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
                yield r["conv_id"], n_turns, turns.hexdigest(), n_chars, replies.hexdigest(), len(r["chat"])
                n_chars, replies = 0, hashlib.sha256()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    start, end = F.col("target_start").cast("int"), F.col("target_end").cast("int")
    # Contexts are read once for each chat, from its whole text, which comes last.
    said = formatted.select(
        "conv_id", "place", F.col("formatted").substr(start + 1, end - start).alias("reply"),
        F.when(F.col("whole"), F.col("formatted")).alias("chat"),
    )
    said = said.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return said.mapInArrow(lambda b: _batches(rows(b), names, types), schema)


def write_chats(turns: DataFrame, path: str) -> None:
    """Store the examples under ``path``, replacing what is there."""
    format_chats(turns).write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_chats(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
