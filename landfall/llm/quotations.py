"""Links quotations in messages to the messages they come from.

Lines that start with one or more > are quoted, one level for each. Passages are lines of one level up to
an empty line. Their sentences are normalised and hashed, so that neither wrapping nor case nor a
quotation cut short matters. The hashes of quoted sentences are joined to those that earlier messages
of the same conversation say in their own words. That gives each message the one it replies to, and the
conversation without quotes.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.frames import settled, widened


#: Ends a line that names whom the quotation below it is from: a time, or a verb of writing, and a colon.
_NAMES_AUTHOR = re.compile(r"(?:\d[:.]\d\d|\b(?:wrote|writes|schrieb|escribi\u00f3|\u00e9crit|scritto|skrev|\u043f\u0438\u0441\u0430\u043b\w*)\b).*:\s*$")
_SENTENCE = re.compile(r"[^.!?\u3002\uff01\uff1f]+")


def _levels(text: str) -> list[tuple[int, str]]:
    """Every line with its quote level and without its marks."""
    out = []
    for line in text.replace("\r\n", "\n").split("\n"):
        level, rest = 0, line
        while rest.lstrip(" ").startswith(">"):
            level, rest = level + 1, rest.lstrip(" ")[1:]
        out.append((level, rest.removeprefix(" ") if level else line))
    return out


def passages(text: str) -> list[tuple[int, str]]:
    """(quote level, passage) in order; own passages have level 0 and keep their line breaks. Lines that
    only name the author of the quotation below them are left out."""
    lines = _levels(text)
    # A long quoted line that was broken on the way has lost the marks of its rest.
    for i in range(1, len(lines) - 1):
        (before, start), (level, rest), (after, _) = lines[i - 1 : i + 2]
        if level == 0 < min(before, after) and rest.strip() and start.strip() and start.rstrip()[-1] not in ".!?:":
            lines[i] = before, rest
    for i in range(len(lines) - 1, 0, -1):
        (level, line), (before, named) = lines[i], lines[i - 1]
        if level > before and _NAMES_AUTHOR.search(named):
            lines[i - 1] = before, ""
        elif level > before and i > 1 and named.rstrip().endswith(":") and lines[i - 2][0] == before and _NAMES_AUTHOR.search(f"{lines[i - 2][1]} {named}"):
            lines[i - 1] = before, ""
        else:
            continue
        # Its first half may stand on a line of its own, which then ends in a comma.
        if i > 1 and lines[i - 2][0] == before and re.search(r"\d.*,\s*$", lines[i - 2][1]):
            lines[i - 2] = before, ""
    out, held, last = [], [], 0
    for level, line in [*lines, (0, "")]:
        if held and (level != last or not line.strip()):
            out.append((last, "\n".join(held)))
            held = []
        if line.strip():
            held.append(line)
        last = level
    return out


def sentences(passage: str) -> list[str]:
    """The sentences of a passage, each once, without regard to case, white space and how accents are written."""
    flat = " ".join(unicodedata.normalize("NFC", passage).lower().split())
    return list(dict.fromkeys(s for m in _SENTENCE.finditer(flat) if (s := m[0].strip(" []()\"'"))))


def _hash(sentence: str) -> int:
    return xxhash.xxh64_intdigest(sentence.encode("utf-8", "replace")) - (1 << 63)


def _read(place: int):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            found = [passages(x or "") for x in t.column(place).to_pylist()]
            own = ["\n\n".join(p for level, p in ps if level == 0) for ps in found]
            hashes = [[{"level": level, "part": i, "hash": _hash(s), "size": len(s)}
                       for i, (level, whole) in enumerate(ps) for s in sentences(whole)] for ps in found]
            kind = pa.list_(pa.struct([("level", pa.int32()), ("part", pa.int32()), ("hash", pa.int64()), ("size", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*t.columns, pa.array(own, pa.string()), pa.array(hashes, kind)],
                                             [*t.schema.names, "own_text", "_passages"])
    return run


def link_quotations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """Every message with own_text (without quotes), reply_to (the turn it answers), thread (the turn
    that began its exchange), depth (replies from there to the message), and n_quotes and n_linked
    (quoted passages, and those found). Sorted by conversation, thread and turn, messages follow what
    they answer. Columns of these names in the input are replaced.

    A quoted sentence comes from the latest earlier turn that says it. Of several turns that a message
    quotes at its lowest level, it answers the one with most quoted text, then the latest. A quote that
    nobody said stays unlinked; a message without a link begins a thread. Null texts are empty; null
    conversations or turns aren't linked; messages that share a conversation and turn are answered as
    one.
    """
    rows = messages.drop("own_text", "reply_to", "thread", "depth", "n_quotes", "n_linked")
    read = settled(rows.mapInArrow(_read(rows.columns.index(text)), widened(
        rows, "own_text string, _passages array<struct<level:int,part:int,hash:bigint,size:int>>")))
    said = read.select(F.col(conversation).alias("_c"), F.col(turn).alias("_t"), F.explode("_passages").alias("p")).select("_c", "_t", "p.*")
    once = said.groupBy("_c", "_t", "hash", (F.col("level") == 0).alias("own")).agg(
        F.min("level").alias("level"), F.max("size").alias("size"), F.collect_set("part").alias("parts"))
    # A turn's quotes come before what it says itself, so they only see earlier turns.
    earlier = Window.partitionBy("_c", "hash").orderBy("_t", "own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = (once.withColumn("origin", F.last(F.when(F.col("own"), F.col("_t")), ignorenulls=True).over(earlier))
              .where("not own and origin is not null and _c is not null and _t is not null"))
    votes = linked.groupBy("_c", "_t", "level", "origin").agg(F.sum("size").alias("size"), F.flatten(F.collect_list("parts")).alias("parts"))
    answers = settled(votes.groupBy("_c", "_t").agg(
        F.max(F.struct(-F.col("level"), "size", "origin")).getField("origin").alias("reply_to"),
        F.size(F.array_distinct(F.flatten(F.collect_list("parts")))).alias("n_linked")))

    # Each step doubles how far back a message's thread is known; those that got to its first
    # message are done.
    known = answers.select("_c", "_t", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"), F.lit(True).alias("moved"))
    while not known.where("moved").isEmpty():
        back = known.select("_c", F.col("_t").alias("thread"), F.col("thread").alias("further"), F.col("depth").alias("more"))
        further = known.where("moved").drop("moved").join(back, ["_c", "thread"], "left").select(
            "_c", "_t", F.coalesce("further", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("further").isNotNull().alias("moved"))
        known = settled(further.unionByName(known.where("not moved")))
    links = answers.join(known.drop("moved"), ["_c", "_t"])
    n_quotes = F.size(F.array_distinct(F.transform(F.filter("_passages", lambda p: p["level"] > 0), lambda p: p["part"])))
    return read.join(links, (F.col(conversation) == F.col("_c")) & (F.col(turn) == F.col("_t")), "left").select(
        *rows.columns, "own_text", "reply_to", F.coalesce("thread", turn).alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
        n_quotes.alias("n_quotes"), F.coalesce("n_linked", F.lit(0)).cast("int").alias("n_linked"))
