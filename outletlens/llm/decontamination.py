"""Find documents that hold benchmark items, also with small edits.

An item with an error budget of k edits is split into k + 1 pieces. Wherever the item occurs with at most k
edits, one piece occurs unchanged (the pigeonhole principle), so one Aho-Corasick pass over a document
finds every place worth a look. There, Myers' bit-parallel algorithm computes the edit distance of the whole
item to the best matching stretch of text. Short items allow no edits and count only as whole words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import tables
from outletlens.session import cut_lineage

ERROR_RATE = 0.08
SHORT_CHARS = 20  # shorter items are found only unchanged and as whole words
ITEM_BLOCK_BYTES = 8 << 20  # items searched in one pass; more items take more passes
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")


def fold(text: str) -> str:
    """A-Z in lower case and white space as blanks; positions stay."""
    return text.encode().translate(_FOLD).decode()


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Smallest edit distance of a pattern to any stretch of ``text``, and the end of the first such stretch.

    ``masks`` has, for each character, the bits of the pattern's positions that hold it (Myers 1999).
    """
    ones, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score = ones, 0, length
    best, end = length, 0
    for i, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = ((((equal & plus) + plus) ^ plus) | equal | minus) & ones
        rise = minus | ~(diagonal | plus) & ones
        fall = plus & diagonal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
            if score < best:
                best, end = score, i
        rise, fall = rise << 1, fall << 1
        plus = (fall | ~(diagonal | rise)) & ones
        minus = rise & diagonal
    return best, end


def _whole_words(text: str, begin: int, end: int) -> bool:
    """Whether no word of the text goes on beyond the stretch."""
    return not (begin > 0 and text[begin - 1].isalnum() and text[begin].isalnum()
                or end < len(text) and text[end].isalnum() and text[end - 1].isalnum())


def _masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    return dict(masks)


class ItemMatcher:
    """The pieces of a block of items as one automaton, and what it takes to verify a hit."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, short_chars: int):
        self.items = []
        pieces = defaultdict(list)
        for item_id, text in items:
            pattern = fold(text or "").strip()
            if not pattern:
                continue
            short = len(pattern) < short_chars
            budget = 0 if short else int(len(pattern) * error_rate)
            cuts = [len(pattern) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[pattern[a:b]].append((len(self.items), a))
            self.items.append((item_id, pattern, short, budget, _masks(pattern), _masks(pattern[::-1])))
        self.pieces = dict(pieces)
        self.automaton = None

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """item_id, edit distance, start and end of the best match of each item in the text."""
        if not self.pieces:
            return []
        if self.automaton is None:  # built where it is used, as it is larger than the pieces
            self.automaton = ahocorasick.Automaton()
            for piece, places in self.pieces.items():
                self.automaton.add_word(piece, (len(piece), places))
            self.automaton.make_automaton()
        text = fold(text)
        found: dict[int, tuple[int, int, int]] = {}
        done: dict[int, list[tuple[int, int]]] = defaultdict(list)  # stretches compared with an item
        for last, (size, places) in self.automaton.iter(text):
            for i, offset in places:
                item_id, pattern, short, budget, masks, backward = self.items[i]
                if found.get(i, (1,))[0] == 0:
                    continue
                begin = last + 1 - size - offset  # where the item begins if nothing was edited
                if text.startswith(pattern, max(begin, 0)) and begin >= 0:
                    if not short or _whole_words(text, begin, begin + len(pattern)):
                        found[i] = (0, begin, begin + len(pattern))
                    continue
                low, high = max(begin - budget, 0), min(begin + len(pattern) + budget, len(text))
                if budget == 0 or any(a <= low and high <= b for a, b in done[i]):
                    continue
                # Wide enough for the other pieces of the same match. No later hit needs stretches that end before this one.
                low, high = max(low - budget, 0), min(high + budget, len(text))
                done[i] = [(a, b) for a, b in done[i] if b > last] + [(low, high)]
                distance, end = best_match(masks, len(pattern), text[low:high])
                if distance <= budget and distance < found.get(i, (budget + 1,))[0]:
                    end += low
                    reach = text[max(end - len(pattern) - budget, 0):end][::-1]
                    found[i] = (distance, end - best_match(backward, len(pattern), reach)[1], end)
        return [(self.items[i][0], *match) for i, match in sorted(found.items())]


def find_benchmark_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
                         short_chars: int = SHORT_CHARS) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, distance, start and end (code points).

    An item is found where its text occurs with at most ``error_rate`` times its length in edits; A-Z match
    a-z, and kinds of white space match each other. There is one row per document and item, for the best match.
    Items shorter than ``short_chars`` characters are found only without edits and as whole words. Items that are null or
    blank are never found. Null and empty texts hold no item. Rows that repeat a doc_id or an item_id are each searched; rows
    of the result are distinct. Other columns of both tables are ignored.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string")) \
        .where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // ITEM_BLOCK_BYTES))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")) \
        .where("text is not null")

    def search(number: int) -> DataFrame:
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).distinct().collect()
        matcher = ItemMatcher(sorted(((r["item_id"], r["text"]) for r in block), key=str), error_rate, short_chars)
        shared = docs.sparkSession.sparkContext.broadcast(matcher)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                        for match in shared.value.find(text)]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "distance", "start", "end"])

        return texts.mapInArrow(find, "doc_id long, item_id long, distance long, start long, end long")

    return reduce(DataFrame.union, map(search, range(passes))).distinct()


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Items shorter than ``SHORT_CHARS`` characters remove nothing: such text says too little about where it comes from.
    """
    telling = items.where(F.length(F.btrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))) >= SHORT_CHARS)
    held = cut_lineage(find_benchmark_items(docs, telling).select(F.col("doc_id").alias("held_id")).distinct())
    return docs.join(held, docs["doc_id"].eqNullSafe(held["held_id"]), "left_anti")


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items that documents hold."""
    return find_benchmark_items(tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir))
