"""Groups of documents with the same text, told apart by tries of the whole texts.

Texts count as the same when they are equal after all spaces, tabs and line ends
are taken out. Equality is decided on full byte strings, never on hashes alone:
a compressed radix trie (a Patricia trie) holds the texts, and each text ends at
a node of its own that remembers its best document.

Every task first puts its own documents into a trie, so however many copies a text
has, each task passes it on once. A trie that outgrows its memory hands over its
largest subtree early and goes on without it. The texts then meet by length and
content hash, where small tries find the owner of each group. Documents learn their
owner from the number of their text within the first task, so the documents of a
huge group stay spread over all tasks.

Null texts are empty texts, and all empty texts are one group. Documents with null or
repeated ids count one by one; null ids come last where ids decide. Other columns
of the documents play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import limit_text_batches, stored

#: Bytes of text that a task's trie holds before it hands over a subtree.
TRIE_BYTES = 64 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"


@dataclass
class Owner:
    """The best document of a text so far; smaller ``rank`` is better."""

    group: int
    rank: tuple
    copies: int = 0

    def add(self, rank: tuple, copies: int) -> None:
        self.rank = min(self.rank, rank)
        self.copies += copies


@dataclass
class Node:
    """What follows the parent's text. ``owner`` is set where a text ends."""

    edge: bytes
    owner: Owner | None = None
    children: dict[int, Node] = field(default_factory=dict)


def _common(a: bytes, b: bytes, at: int) -> int:
    """How many first bytes of ``a`` equal those of ``b`` from ``at`` on."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if b.startswith(a[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed radix trie over byte strings."""

    def __init__(self) -> None:
        self.root = Node(b"")
        #: Bytes held below each first byte.
        self.held: dict[int, int] = {}

    def find(self, text: bytes) -> Node:
        """The node at which ``text`` ends, made if need be."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.held[text[0]] = self.held.get(text[0], 0) + len(child.edge)
            elif not text.startswith(child.edge, at):
                same = _common(child.edge, text, at)
                upper = Node(child.edge[:same], None, {child.edge[same]: child})
                child.edge = child.edge[same:]
                child = node.children[text[at]] = upper
            node, at = child, at + len(child.edge)
        return node

    def largest(self) -> int:
        """The first byte of the subtree that holds most."""
        return max(self.held, key=self.held.__getitem__)

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, Owner]]:
        """Removes a subtree of the root, or everything; gives its texts and their owners."""
        if first is None:
            todo = [(b"", self.root)]
            self.__init__()
        else:
            todo = [(b"", self.root.children.pop(first))]
            del self.held[first]
        while todo:
            before, node = todo.pop()
            text = before + node.edge
            if node.owner is not None:
                yield text, node.owner
            todo += ((text, child) for child in node.children.values())


MEMBERS = "row long, id long, group long"
OWNERS = "text binary, chars long, keep_id long, keep_row long, copies long"


def exact_duplicate_groups(docs: DataFrame, id_column: str, text_column: str, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """For each of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The document that stays is the one with most characters, counted with its
    whitespace, then the one with the smallest id. ``text_sha256`` is of the text
    without whitespace.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # Members and texts come from one pass: a text's number is that of its first document in the task.
    first = stored(texts.mapInArrow(lambda batches: _within_task(batches, trie_bytes), f"{MEMBERS}, {OWNERS}"), "task-texts")
    owned = first.where("text is not null").select("group", *(c.split()[0] for c in OWNERS.split(", ")))
    met = owned.withColumns({"length": F.octet_length("text"), "content": F.xxhash64("text")})
    met = met.repartition("length", "content").sortWithinPartitions("length", "content")
    owners = met.mapInArrow(_across_tasks, "group long, keep_id long, keep_row long, group_size long, text_sha256 string")
    members = first.where("row is not null").select("row", "id", "group")
    return members.join(owners, "group").select("id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def _rank(chars: int, doc: int | None, row: int) -> tuple:
    return -chars, doc is None, doc or 0, row


def _owner_columns(found: Iterable[tuple[bytes, Owner]]) -> list[list]:
    rows = [(o.group, text, -o.rank[0], None if o.rank[1] else o.rank[2], o.rank[3], o.copies) for text, o in found]
    return [list(c) for c in zip(*rows)] if rows else [[] for _ in range(6)]


def _within_task(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Documents with their text's number, and texts with their best document, as rows of two kinds."""
    trie = Trie()
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
    names = ["row", "id", "group", "text", "chars", "keep_id", "keep_row", "copies"]

    def batch_of(*columns: Iterable) -> pa.RecordBatch:
        size = max(len(c) for c in columns if c is not None)
        return pa.RecordBatch.from_arrays([pa.nulls(size, k) if c is None else pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def handed_over(first: int | None = None) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, Owner]] = []
        size = 0
        for text, owner in trie.take(first):
            held.append((text, owner))
            size += len(text)
            if size > 4 << 20:
                yield owner_batch(held)
                held, size = [], 0
        if held:
            yield owner_batch(held)

    def owner_batch(held: list) -> pa.RecordBatch:
        group, *rest = _owner_columns(held)
        return batch_of(None, None, group, *rest)

    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        rows, ids, chars = (x.to_pylist() for x in (batch.column("row"), batch.column("id"), pc.utf8_length(texts)))
        groups = []
        for row, doc, count, text in zip(rows, ids, chars, texts.cast(pa.binary())):
            node = trie.find(text.as_py().translate(None, WHITESPACE))
            rank = _rank(count, doc, row)
            if node.owner is None:
                node.owner = Owner(row, rank)
            node.owner.add(rank, 1)
            groups.append(node.owner.group)
        if groups:
            yield batch_of(rows, ids, groups, *[None] * 5)
        while sum(trie.held.values()) > most:
            yield from handed_over(trie.largest())
    yield from handed_over()


def _across_tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The owner of every text's number. Texts that may be equal come one after another."""
    trie, groups, now = Trie(), {}, None

    def decided() -> Iterator[tuple]:
        for text, owner in trie.take():
            digest = hashlib.sha256(text).hexdigest()
            for group in groups.pop(owner.group):
                yield group, None if owner.rank[1] else owner.rank[2], owner.rank[3], owner.copies, digest

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.string()]
        names = ["group", "keep_id", "keep_row", "group_size", "text_sha256"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    done: list[tuple] = []
    for batch in batches:
        numbers = zip(*(batch.column(c).to_pylist() for c in ("length", "content", "group", "chars", "keep_id", "keep_row", "copies")))
        for (length, content, group, chars, doc, row, copies), text in zip(numbers, batch.column("text")):
            if (length, content) != now:
                done += decided()
                now = length, content
            node = trie.find(text.as_py())
            rank = _rank(chars, doc, row)
            if node.owner is None:
                node.owner = Owner(group, rank)
            node.owner.add(rank, copies)
            groups.setdefault(node.owner.group, []).append(group)
        if done:
            yield rows(done)
            done = []
    done += decided()
    if done:
        yield rows(done)
