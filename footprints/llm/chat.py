"""Bring conversations of any common layout into one training format.

Data sets hold the same turns as rows, as lists of messages or as instruction and answer.
A layout is recognised by its schema fingerprint, a hash of the nested field paths that
carry turns; each known fingerprint selects a declarative mapping to canonical turns.
Typed tables have one fingerprint, JSON records one each.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a
backslash is doubled and ``<|`` becomes ``<\\|``, so no text can pose as a marker and the
turns can be read back exactly. The loss mask covers the texts of the assistant.

A formatted conversation stays one row for each turn, in order: its size is not bounded,
and readers go through it as a stream.

Defined results: NULL roles and texts count as empty; turns with the same number are
ordered by role and text; records of no known layout have no turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
FORMATTED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURN_TYPE = "array<struct<role:string,text:string>>"


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else F.coalesce(F.try_element_at(F.create_map(*map(F.lit, chain(*NAMES.items()))), role), role)
    return F.struct(role.cast("string").alias("role"), text.cast("string").alias("text"))


def _listed(field: str, role: str, text: str) -> Callable[[Callable[[str], Column]], Column]:
    return lambda get: F.transform(get(field), lambda m: _turn(m[role], m[text]))


def _asked(question: str, answer: str) -> Callable[[Callable[[str], Column]], Column]:
    return lambda get: F.array(_turn("user", get(question)), _turn("assistant", get(answer)))


def _instructed(get: Callable[[str], Column]) -> Column:
    return F.array(_turn("user", F.concat_ws("\n\n", get("instruction"), F.nullif(get("input"), F.lit("")))), _turn("assistant", get("output")))


TURN_ROW = ("turn", "role", "text")  # of tables with a row for each turn

# Field paths that make a layout, further ones that it may have, and its mapping to turns.
LAYOUTS = [
    (("messages[].role", "messages[].content"), (), _listed("messages", "role", "content")),
    (("conversations[].from", "conversations[].value"), (), _listed("conversations", "from", "value")),
    (("instruction", "output"), ("input",), _instructed),
    (("prompt", "completion"), (), _asked("prompt", "completion")),
    (("prompt", "response"), (), _asked("prompt", "response")),
    (TURN_ROW, (), lambda get: F.array(_turn(get("role"), get("text")))),
]
KNOWN = sorted({p for paths, more, _ in LAYOUTS for p in paths + more})
RECORD = (
    "messages array<struct<role:string,content:string>>, conversations array<struct<`from`:string,value:string>>, "
    "instruction string, input string, output string, prompt string, completion string, response string, "
    "turn long, role string, text string"
)


def fingerprint(paths: set[str]) -> str:
    """Hash of those field paths that can carry turns."""
    return hashlib.sha256(",".join(p for p in KNOWN if p in paths).encode()).hexdigest()


MAPPINGS = {
    fingerprint({*paths, *some}): mapping for paths, more, mapping in LAYOUTS for n in range(len(more) + 1) for some in combinations(more, n)
}


def field_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """The nested field paths of a type."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, T.StructType):
        return set().union(*(field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name) for f in kind))
    return {prefix}


def _as_rows(df: DataFrame, conv_id: str, turns: Column, number: Column) -> DataFrame:
    """A row for each turn; ``number`` is that of a row which holds a single one."""
    return df.select(F.col(conv_id).alias("conv_id"), number.alias("_number"), F.posexplode(turns)).select(
        "conv_id", F.coalesce("_number", F.col("pos").cast("long")).alias("turn"), "col.role", "col.text")


def canonical_turns(df: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """``conv_id, turn, role, text`` from a typed table of any known layout."""
    paths = field_paths(df.schema) - {conv_id}
    # rows of turns are read as such whatever other columns they have
    mapping = MAPPINGS.get(fingerprint(set(TURN_ROW) if paths >= set(TURN_ROW) else paths))
    if mapping is None:
        raise ValueError(f"no known conversation layout among the fields {sorted(paths)}")

    def get(name: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast("string")

    return _as_rows(df, conv_id, mapping(get), get("turn").cast("long"))


def canonical_records(df: DataFrame, record: str, conv_id: str = "conv_id") -> DataFrame:
    """``conv_id, turn, role, text`` from JSON records that may each have another layout."""
    none = F.array().cast("array<string>")

    def keys(value: Column, prefix: str = "") -> Column:
        return F.coalesce(F.transform(F.json_object_keys(value), lambda key: F.concat(F.lit(prefix), key)), none)

    lists = (keys(F.get_json_object(record, f"$.{name}[0]"), f"{name}[].") for name in ("messages", "conversations"))
    paths = F.concat(keys(F.col(record)), *lists)
    found = F.sha2(F.array_join(F.array_intersect(F.array(*map(F.lit, KNOWN)), paths), ","), 256)
    parsed = df.select(conv_id, found.alias("_layout"), F.from_json(record, RECORD).alias("_record"))
    turns = F.lit(None).cast(TURN_TYPE)
    for key, mapping in MAPPINGS.items():
        turns = F.when(F.col("_layout") == key, mapping(lambda name: F.col(f"_record.{name}"))).otherwise(turns)
    return _as_rows(parsed, conv_id, turns, F.col("_record.turn"))


def escape(text: Column) -> Column:
    """A text in which no marker can occur; NULL is empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_stop`` for canonical turns.

    A conversation's training text is its ``formatted`` pieces in order, dealt out by
    conversation and sorted; the loss mask is given in code points of each piece.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    start = F.length(role) + len(TURN) + len(TEXT)
    trained = F.coalesce(F.col("role") == "assistant", F.lit(False))
    return rows.select(
        "conv_id", "turn", F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END)).alias("formatted"),
        start.alias("loss_start"), F.when(trained, start + F.length(text)).otherwise(start).alias("loss_stop"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, read from its text and loss mask as a stream.

    ``turns_sha256`` covers role, newline, text and newline of every turn, ``loss_sha256``
    all text under the mask, both as they were before formatting.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, schema = None, None, None

        def closed() -> tuple:
            n, turns, chars, loss, size = state
            return current, n, turns.hexdigest(), chars, loss.hexdigest(), size

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=columns)

        for batch in batches:
            schema, done = batch.schema, []
            for conv_id, _, piece, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv_id != current:
                    if state:
                        done.append(closed())
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in FORMATTED.findall(piece):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                trained = unescape(piece[start:stop])
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(piece)
            yield batch_of(done)
        if state:
            yield batch_of([closed()])

    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_stop").mapInArrow(run, schema)
