"""Build a prefix trie of conversation turns and compute the tokens saved by prefix sharing.

A conversation's key is the sequence of its turn ids (:mod:`.turn_keys`). Keys are inserted into
adaptive radix trees (:mod:`.radix_tree`), which branch on bytes. Only depths that fall on a turn
boundary become trie nodes.

To distribute the work, keys are sorted and range-partitioned with roughly equal turn counts, so
even a hot prefix or a heavily duplicated conversation is split across tasks. Each range's tree also
receives the last key of the previous range, without its conversation. That boundary key identifies
the nodes and branches already counted, so every metric is additive across ranges. Only nodes on the
path of the boundary key or the range's own last key can span ranges. These "open" nodes are merged.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sha2,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockledger.frames import union_all
from stockledger.llm.batches import BLOCK_BYTES, chunk_by_bytes
from stockledger.llm.corpus import broadcast_if_small, store
from stockledger.llm.radix_tree import RadixTree
from stockledger.llm.turn_keys import SEGMENT_KEY, TURN_BYTES, conversation_keys
from stockledger.operators.matching import skew_safe_join
from stockledger.operators.ranking import with_running_totals

# Number of turns per tree and per key. These affect performance, not results.
RANGE_TURNS = 20_000
SEGMENT_TURNS = 2_000

_SUBTREE_SUMS = ("n_forks", "saved_tokens")
_PARTIAL_NODE_SCHEMA = (
    "range bigint, is_top boolean, open_id binary, open_parent binary, conv_id bigint, "
    "depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_forks bigint, "
    "saved_tokens bigint, n_words bigint, ends string"
)


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    range_turns: int = RANGE_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return one row per distinct prefix of turns, starting with the empty root at ``depth`` 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may list extra
    ``conv_id`` values, with or without turns. A node's members are the conversations that start
    with its prefix. A node is identified by its lowest member ``conv_id`` and its depth, and has:

    - ``parent_conv_id``, which is null at the root;
    - ``n_convs`` members, ``n_children``, and ``n_leaves`` in its subtree, including itself;
    - ``saved_tokens``, the words saved in its subtree by storing each node once;
    - ``ends_sha256``, the hash of the ascending, comma-separated ids of members that end at it;
    - ``n_words``, the word count of its last turn.

    Null turn numbers sort first, and ties are broken by role and then by turn id. A duplicate row
    counts as another turn, a null role or text is treated as empty, and rows without a ``conv_id``
    are dropped. Texts are never truncated or shuffled, and a conversation may have any number of
    turns. Other columns are not read. With no conversations the result is empty, without a root.
    """
    keys = conversation_keys(turns, conversations, segment_turns)
    partial_nodes = store(
        _build_partial_nodes(_with_tail_totals(keys, range_turns), range_turns),
        "trie-pieces",
    )
    merged_nodes = store(
        _merge_partial_nodes(partial_nodes.where("open_id IS NOT NULL")), "open-nodes"
    )
    closed_nodes = partial_nodes.where("open_id IS NULL").withColumn(
        "ends_sha256", sha2("ends", 256)
    )
    nodes = merged_nodes.unionByName(closed_nodes.select(*merged_nodes.columns))
    parents = merged_nodes.selectExpr(
        "open_id AS open_parent", "conv_id AS parent_conv_id"
    )
    unlinked_nodes = nodes.where("open_parent IS NOT NULL").drop("parent_conv_id")
    linked_nodes = skew_safe_join(
        unlinked_nodes, broadcast_if_small(parents), ["open_parent"]
    )
    return linked_nodes.unionByName(nodes.where("open_parent IS NULL")).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_forks + 1 AS n_leaves",
        "saved_tokens",
        "ends_sha256",
        "n_words",
    )


def _with_tail_totals(keys: DataFrame, range_turns: int) -> DataFrame:
    """Add to each segment of a very long conversation the subtree totals of its later segments.

    The later segments are built in a preliminary pass. Each tree's totals are attributed to its
    member with the lowest id, whose path includes every ancestor node.
    """
    zeroed_keys = keys.withColumns(dict.fromkeys(_SUBTREE_SUMS, lit(0).cast("bigint")))
    if zeroed_keys.where("depth > 0").isEmpty():
        return zeroed_keys
    segment_roots = _build_partial_nodes(
        zeroed_keys.where("depth > 0"), range_turns
    ).where("is_top")
    segment_totals = union_all(
        [zeroed_keys.where("onward IS NOT NULL"), segment_roots]
    ).select(*SEGMENT_KEY, *_SUBTREE_SUMS)
    tail_window = Window.partitionBy("conv_id").orderBy(desc("depth"))
    tail_window = tail_window.rangeBetween(Window.unboundedPreceding, -1)
    tail_totals = segment_totals.withColumns(
        {name: F.sum(name).over(tail_window) for name in _SUBTREE_SUMS}
    )
    return keys.join(tail_totals.distinct(), SEGMENT_KEY, "left").fillna(
        0, _SUBTREE_SUMS
    )


def _build_partial_nodes(keys: DataFrame, range_turns: int) -> DataFrame:
    """Build a tree for each range and return the partial aggregates of its nodes."""
    schema = to_arrow_schema(StructType.fromDDL(_PARTIAL_NODE_SCHEMA))

    def build_node_table(range_keys: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [vars(node) for node in _build_range_nodes(range_keys)], schema
        )

    return (
        _assign_ranges(keys, range_turns)
        .groupBy("range")
        .applyInArrow(build_node_table, _PARTIAL_NODE_SCHEMA)
    )


def _assign_ranges(keys: DataFrame, range_turns: int) -> DataFrame:
    """Assign each key a ``range``, copying each range's last key to the next with a null id."""
    key_size = size("words") + 1
    with_totals = with_running_totals(
        keys, [col("key"), col("conv_id")], {"through": key_size}
    )
    primary_range = expr(f"(through - size(words) - 1) DIV {range_turns}")
    ranges = array_distinct(array(primary_range, expr(f"through DIV {range_turns}")))
    exploded = with_totals.withColumn("range", explode(ranges))
    return exploded.withColumn(
        "conv_id", when(col("range") == primary_range, col("conv_id"))
    )


@dataclass
class _Prefix:
    """Partial aggregates for a trie node within one range. A subtree has ``n_forks + 1`` leaves.

    ``is_known`` means an earlier range already counted the node. ``is_top`` marks a segment root.
    """

    range: int
    parent: "_Prefix | None" = None
    turn_id: bytes = b""
    depth: int = 0
    n_words: int = 0
    ending: list[int] = field(default_factory=list)
    is_top: bool = False
    is_known: bool = False
    is_open: bool = False
    conv_id: int | None = None
    n_convs: int = 0
    n_branches: int = 0
    n_children: int = 0
    n_forks: int = 0
    saved_tokens: int = 0
    ends: str = ""
    open_id: bytes | None = None
    open_parent: bytes | None = None
    parent_conv_id: int | None = None

    @classmethod
    def at(cls, row: dict, position: int, parent: "_Prefix | None") -> "_Prefix":
        """Create the node for the id at ``position`` in a key. The first id is the key's context."""
        id_bytes = row["key"][position * TURN_BYTES : (position + 1) * TURN_BYTES]
        if parent is None:
            return cls(row["range"], depth=row["depth"], is_top=True, open_id=id_bytes)
        return cls(
            row["range"], parent, id_bytes, parent.depth + 1, row["words"][position - 1]
        )

    def receive(self, row: dict, is_last: bool) -> None:
        """Record a key that ends at this node. Its conversation also ends unless ``onward`` is set."""
        self.open_id = self.open_id or row["onward"]
        self.is_known |= row["conv_id"] is None
        self.is_open = self.is_known or is_last
        if row["conv_id"] is not None:
            self._add_members(1, row["conv_id"])
            self.n_forks += row["n_forks"]
            self.saved_tokens += row["saved_tokens"]
            if not row["onward"]:
                self.ending.append(row["conv_id"])

    def close(self) -> None:
        """Add this node's contribution to its children's totals and propagate them to the parent."""
        self.ends = ",".join(map(str, sorted(self.ending)))
        self.n_forks += max(self.n_branches - 1, 0)
        self.saved_tokens += (self.n_convs - (not self.is_known)) * self.n_words
        if parent := self.parent:
            parent._add_members(self.n_convs, self.conv_id)
            parent.is_known |= self.is_known
            parent.is_open |= self.is_open
            parent.n_branches += 1
            parent.n_children += not self.is_known
            parent.n_forks += self.n_forks
            parent.saved_tokens += self.saved_tokens

    def link(self) -> None:
        """Set the parent references and give an open node an id that is stable across ranges.

        The parent must be linked first.
        """
        if self.parent:
            self.open_parent, self.parent_conv_id = (
                self.parent.open_id,
                self.parent.conv_id,
            )
        if self.is_open and not self.open_id:
            self.open_id = hashlib.sha256(self.open_parent + self.turn_id).digest()

    def _add_members(self, count: int, min_conv_id: int | None) -> None:
        if count:
            self.conv_id = (
                min(self.conv_id, min_conv_id) if self.n_convs else min_conv_id
            )
            self.n_convs += count


def _build_range_nodes(keys: pa.Table) -> list[_Prefix]:
    """Build one range's radix tree and aggregate it at turn boundaries."""
    tree = RadixTree()
    row_by_key = {}
    rows_by_node = {}
    for row in keys.to_pylist():
        row_by_key[row["key"]] = row
        rows_by_node.setdefault(tree.insert(row["key"]), []).append(row)
    last_node = tree.insert(max(row_by_key))
    prefixes, stack = [], [(tree.root, 0, None)]
    while stack:
        node, n_consumed, prefix = stack.pop()
        n_ids = node.depth // TURN_BYTES
        for position in range(n_consumed, n_ids):
            prefix = _Prefix.at(row_by_key[node.key], position, prefix)
            prefixes.append(prefix)
        for row in rows_by_node.get(node, ()):
            prefix.receive(row, is_last=node is last_node)
        stack += [(child, n_ids, prefix) for child in node.children()]
    for prefix in reversed(prefixes):
        prefix.close()
    for prefix in prefixes:
        prefix.link()
    return [prefix for prefix in prefixes if prefix.n_convs]


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge each open node's partial aggregates and hash the ids of conversations ending there.

    At a segment boundary, the later segment contributes only its children and ending conversations.
    """
    sum_cols = ("n_convs", *_SUBTREE_SUMS)
    totals = partial_nodes.groupBy("open_id", "depth").agg(
        *(
            F.min(name).alias(name)
            for name in ("open_parent", "conv_id", "parent_conv_id")
        ),
        *(
            expr(f"sum(if(is_top AND depth > 0, 0, {name})) AS {name}")
            for name in sum_cols
        ),
        F.sum("n_children").alias("n_children"),
        F.max("n_words").alias("n_words"),
    )
    digests = _compute_node_digests(partial_nodes.where("ends <> ''"))
    digest = coalesce("ends_sha256", sha2(lit(""), 256))
    return totals.join(digests, "open_id", "left").withColumn("ends_sha256", digest)


def _compute_node_digests(partial_nodes: DataFrame) -> DataFrame:
    """Hash each node's ids incrementally in range order, since partial digests cannot be merged."""

    def iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for open_id, node_rows in groupby(rows, itemgetter("open_id")):
            digest = hashlib.sha256(next(node_rows)["ends"].encode())
            for row in node_rows:
                digest.update(f",{row['ends']}".encode())
            yield {"open_id": open_id, "ends_sha256": digest.hexdigest()}

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_pylist,
            chunk_by_bytes(iter_digests(batches), len, BLOCK_BYTES),
        )

    sorted_nodes = partial_nodes.repartition("open_id").sortWithinPartitions(
        "open_id", "range"
    )
    return sorted_nodes.select("open_id", "ends").mapInArrow(
        hash_partition, "open_id binary, ends_sha256 string"
    )
