"""Format conversations as prefix trees so that a model processes shared turns only once.

Sorting conversations by their turns yields the leaves of the prefix tree in depth-first order. Each
task processes one range partition and emits only the turns where a conversation diverges from the
previous one. Position ids and attention intervals give every conversation in a tree the same
context it would have on its own. A very common first turn is spread across many partitions and
trees, and is stored once in each tree. Conversations too long for any context window are split
into parts so that no task has to hold one in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    format_role_header,
    parse_conversation,
    unescape,
)
from starwright.llm.corpus import prepare_workers, sanitize_utf8
from starwright.llm.text_arrays import (
    bounded_ranges,
    mark_run_boundaries,
    list_array,
    list_offsets,
    lengths_to_offsets,
)
from starwright.llm.vocabulary import Vocabulary, decode_token_ids
from starwright.operators.ordered import OrderedGroups

TRAINED_ROLE = "assistant"

_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start int, end int, parent int, n_conversations int,
        ancestors array<struct<start int, end int>>>>,
    conversations array<struct<conv_id long, part long, last_node int>>"""
_CONVERSATION_SCHEMA = """
    conv_id long, part long, formatted string, turns array<struct<role string, text string>>,
    loss_text string"""
_SLICE_BYTES = 4 << 20
_ROWS_PER_BATCH = 128
_ITEMS_PER_BATCH = 1 << 20

# Per-turn overhead added to the role and text size, so that parts of empty turns are also bounded.
_TURN_BYTES = 64

# Number of leading turns in the range partition key. Sorting within a partition uses all turns.
_RANGE_TURNS = 32


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    tree_tokens: int = 8192,
    tree_conversations: int = 1024,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Merge rows of `conv_id`, `turn`, `role` and `text` into trees, one training example each.

    A tree has `token_ids` in depth-first order, their `position_ids` within their conversations,
    and a `loss_mask` over the assistant's text. The template's two special tokens take the ids
    after the vocabulary. `nodes` are the turns: a token attends to its node's `ancestors`
    (half-open intervals) and causally to its own node. `n_conversations` can weight a node's loss.
    `conversations` maps each conversation to its `last_node`. Conversations with different first
    turns share a tree as separate roots.

    A tree is flushed before it would exceed `tree_tokens` or `tree_conversations`; an oversized
    conversation gets its own tree. A conversation of `part_bytes` or more is split at turn
    boundaries into parts of about that size, each formatted as a conversation and numbered in
    ascending order in `part`. For unsplit conversations, `part` is null.

    Null roles and texts are treated as empty, and null ids form one conversation. Rows are not
    deduplicated: ties on turn number are ordered by role and text, and null turn numbers sort last.
    Other columns are ignored. Empty input returns no trees.
    """
    prepare_workers(turns.sparkSession)
    conversations = (
        _collect_turns(turns, part_bytes)
        .withColumn("path", transform("turns", lambda turn: xxhash64(turn)))
        .repartitionByRange(F.slice("path", 1, _RANGE_TURNS), "conv_id", "part")
        .sortWithinPartitions("path", "conv_id", "part")
        .drop("path")
    )
    schema = StructType.fromDDL(_TREE_SCHEMA)
    limits = {"max_tokens": tree_tokens, "max_conversations": tree_conversations}
    build_trees = partial(
        _build_trees, vocabulary=vocabulary, schema=to_arrow_schema(schema), **limits
    )
    return conversations.mapInArrow(build_trees, schema)


def read_conversations(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the attention context of each conversation's last token, for inspection and audits.

    Returns `conv_id`, `part`, the `formatted` text, its unescaped `turns`, and `loss_text` (all
    unescaped text under the loss mask). The job fails if position ids are not consecutive from 0.
    """
    prepare_workers(trees.sparkSession)
    schema = StructType.fromDDL(_CONVERSATION_SCHEMA)
    read_trees = partial(
        _read_trees, vocabulary=vocabulary, schema=to_arrow_schema(schema)
    )
    return trees.mapInArrow(read_trees, schema)


def _collect_turns(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Collect ordered `turns` per `conv_id` and `part`, assigning turns to parts by start offset."""
    message = struct(
        sanitize_utf8("role").alias("role"), sanitize_utf8("text").alias("text")
    ).alias("said")
    sized_turns = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        struct(col("turn").isNull().alias("is_unnumbered"), "turn", message).alias(
            "entry"
        ),
        (octet_length(concat(message.role, message.text)) + _TURN_BYTES).alias("size"),
    )
    with_offsets = OrderedGroups.of(sized_turns, ["conv_id"], ["entry"]).running_sum(
        "end", col("size")
    )
    sorted_messages = sort_array(collect_list("entry"))["said"]
    return (
        with_offsets.rows()
        .groupBy("conv_id", expr(f"(`end` - size) DIV {part_bytes}").alias("part"))
        .agg(
            sorted_messages.alias("turns"), (F.max("end") >= part_bytes).alias("is_cut")
        )
        .select("conv_id", when(col("is_cut"), col("part")).alias("part"), "turns")
    )


@dataclass(frozen=True)
class _Turn:
    """The token ids and loss mask of a formatted turn."""

    ids: np.ndarray
    loss_mask: np.ndarray


@dataclass
class _Tree:
    """A prefix tree built depth-first. `path` holds the nodes of the last conversation added."""

    turns: list[_Turn] = field(default_factory=list)
    positions: list[np.ndarray] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    size: int = 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        for depth, (node, turn) in enumerate(zip(self.path, turns)):
            if not np.array_equal(self.turns[node].ids, turn.ids):
                return depth
        return min(len(self.path), len(turns))

    def size_with(self, turns: list[_Turn]) -> int:
        return self.size + sum(
            len(turn.ids) for turn in turns[self.shared_turns(turns) :]
        )

    def add(self, conversation_key: dict, turns: list[_Turn]) -> None:
        prefix_length = self.shared_turns(turns)
        del self.path[prefix_length:]
        for turn in turns[prefix_length:]:
            self._extend_path(turn)
        for node in self.path:
            self.nodes[node]["n_conversations"] += 1
        self.conversations.append({**conversation_key, "last_node": self.path[-1]})

    def _extend_path(self, turn: _Turn) -> None:
        parent = self.path[-1] if self.path else None
        ancestors = (
            [] if parent is None else _get_attention_intervals(self.nodes[parent])
        )
        start_position = sum(
            interval["end"] - interval["start"] for interval in ancestors
        )
        span = {"start": self.size, "end": self.size + len(turn.ids)}
        self.path.append(len(self.nodes))
        self.nodes.append(
            {**span, "parent": parent, "n_conversations": 0, "ancestors": ancestors}
        )
        self.turns.append(turn)
        self.positions.append(
            np.arange(start_position, start_position + len(turn.ids), dtype=np.int32)
        )
        self.size = span["end"]

    def as_row(self) -> dict:
        return {
            "token_ids": np.concatenate([turn.ids for turn in self.turns]),
            "position_ids": np.concatenate(self.positions),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _build_trees(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    schema: pa.Schema,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[pa.RecordBatch]:
    def generate_trees() -> Iterator[dict]:
        tree = _Tree()
        for conversation_key, turns in _tokenize_conversations(batches, vocabulary):
            is_full = len(tree.conversations) >= max_conversations
            if tree.size and (
                is_full or tree.size_with(turns) > max(max_tokens, tree.size)
            ):
                yield tree.as_row()
                tree = _Tree()
            tree.add(conversation_key, turns)
        if tree.size:
            yield tree.as_row()

    return _batch_rows(generate_trees(), schema, "token_ids")


def _tokenize_conversations(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[dict, list[_Turn]]]:
    for batch in batches:
        text_offsets = lengths_to_offsets(
            pc.binary_length(batch["turns"].flatten().field("text")).to_numpy()
        )
        conversation_bytes = np.diff(text_offsets[list_offsets(batch["turns"])])
        for start, length in bounded_ranges(conversation_bytes, _SLICE_BYTES):
            batch_slice = batch.slice(start, length)
            turns = _format_turns(batch_slice["turns"].flatten(), vocabulary)
            offsets = list_offsets(batch_slice["turns"])
            conversation_keys = batch_slice.select(["conv_id", "part"]).to_pylist()
            for conversation_key, turn_start, turn_end in zip(
                conversation_keys, offsets, offsets[1:]
            ):
                yield conversation_key, turns[turn_start:turn_end]


def _format_turns(turns: pa.StructArray, vocabulary: Vocabulary) -> list[_Turn]:
    def encode(texts: list[str]) -> list[np.ndarray]:
        ids = vocabulary.encode(pa.array(texts, pa.string()))
        return np.split(ids.flatten().to_numpy(), list_offsets(ids)[1:-1])

    roles = turns.field("role").to_pylist()
    headers = encode([format_role_header(role) for role in roles])
    bodies = encode([escape(text) for text in turns.field("text").to_pylist()])
    start_id = len(vocabulary.token_bytes)
    suffix = [start_id + 1, *encode(["\n"])[0]]
    formatted = []
    for role, header, body in zip(roles, headers, bodies):
        ids = np.concatenate([[start_id], header, body, suffix], dtype=np.int32)
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[1 + len(header) : -len(suffix)] = role == TRAINED_ROLE
        formatted.append(_Turn(ids, loss_mask))
    return formatted


def _read_trees(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    special_tokens = pa.array([TURN_START, TURN_END], pa.binary())
    token_bytes = pa.concat_arrays([vocabulary.token_bytes, special_tokens])
    trees = (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))
    rows = (row for tree in trees for row in _read_tree(tree, token_bytes))
    return _batch_rows(rows, schema, "formatted")


def _read_tree(tree: pa.RecordBatch, token_bytes: pa.Array) -> Iterator[dict]:
    ids, positions, loss_mask = (
        tree[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("token_ids", "position_ids", "loss_mask")
    )
    nodes = tree["nodes"].flatten().to_pylist()
    for conversation in tree["conversations"].flatten().to_pylist():
        intervals = _get_attention_intervals(nodes[conversation["last_node"]])
        token_indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in intervals]
        )
        if not np.array_equal(positions[token_indices], np.arange(len(token_indices))):
            raise ValueError(
                f"Conversation {conversation['conv_id']} has wrong position ids"
            )
        boundaries = np.flatnonzero(
            mark_run_boundaries(loss_mask[token_indices], [0, len(token_indices)])
        )
        segments = decode_token_ids(
            list_array(ids[token_indices], boundaries), token_bytes
        ).cast(pa.string())
        formatted = "".join(segments.to_pylist())
        loss_segments = segments.filter(
            loss_mask[token_indices[boundaries[:-1]]]
        ).to_pylist()
        yield {
            "conv_id": conversation["conv_id"],
            "part": conversation["part"],
            "formatted": formatted,
            "turns": parse_conversation(formatted),
            "loss_text": "".join(map(unescape, loss_segments)),
        }


def _batch_rows(
    rows: Iterator[dict], schema: pa.Schema, size_column: str
) -> Iterator[pa.RecordBatch]:
    """Yield record batches bounded by row count and by the total length of `size_column`."""
    buffer, item_count = [], 0
    for row in rows:
        buffer.append(row)
        item_count += len(row[size_column])
        if len(buffer) == _ROWS_PER_BATCH or item_count >= _ITEMS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, item_count = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
