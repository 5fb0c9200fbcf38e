"""Language identification in two steps: first the language family, then the language within it.

A text is described by the average weight of its byte pairs and triples (A-Z in lower case, everything
in ASCII that is not a letter as a blank), so every byte of the whole text counts and no vector per text is
built. One linear support vector machine per family tells it from all others. Within the chosen family, machines for each
two of its languages vote, as related languages share so much that a flat classifier mixes them up. So the model grows
with the number of families, and with pairs only inside a family: all languages listed here take about 175 MB.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import tables, words

#: Families by ISO 639-1 code; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca co es fr gl it la oc pt ro sc",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "celtic": "br cy ga gd gv kw",
    "baltic": "lt lv",
    "uralic": "et fi hu se",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "indo-aryan": "as bn gu hi mr ne or pa sa sd si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt ti",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg mi ms sm su tl",
    "bantu": "ln lg ny rn rw sn st sw tn ts xh zu",
    "tai": "lo th",
    "sinitic": "yue zh",
}
UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 2_000  # labelled texts to learn from; accuracy is flat well before that
BUCKETS = 1 << 16
FEW_JUDGED = 50  # texts; a limit learned from so many counts half
CONFIDENT_SCORE = 0.9  # from which a prediction outweighs a label
EPOCHS = 12
PENALTY = 10.0

_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
for _c in range(ord("a"), ord("z") + 1):
    _FOLD[_c] = _FOLD[_c - 32] = _c
_KINDS = len(np.unique(_FOLD))  # bytes that differ after folding
_RANK = np.searchsorted(np.unique(_FOLD), np.arange(256)).astype(np.int32)
PAIRS = _KINDS ** 2


def _grams(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte pair and the byte triple that begin at each byte but the last two."""
    b = _FOLD[raw]
    triples = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2_654_435_761) >> np.uint32(16)
    kinds = _RANK[b]
    return kinds[:-2] * _KINDS + kinds[1:-1], triples.astype(np.int32) + PAIRS


def _vector(text: str) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(f" {text} ".encode(), np.uint8)
    if len(raw) < 3:
        return np.zeros(0, np.int64), np.zeros(0)
    grams, counts = np.unique(np.concatenate(_grams(raw)), return_counts=True)
    return grams, counts / (len(raw) - 2)


def _separate(one: list, other: list) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine, by dual coordinate descent.

    Vectors are scaled to unit length for learning, and weights back to averages over a text.
    """
    rows = [(g, v, 1.0) for g, v in one] + [(g, v, -1.0) for g, v in other]
    norm = float(np.mean([np.sqrt(v @ v) for _, v, _ in rows]))
    rows = [(g, v / norm, y) for g, v, y in rows]
    squares = [v @ v + 1 for _, v, _ in rows]
    limits = {1.0: PENALTY * len(rows) / (2 * len(one)), -1.0: PENALTY * len(rows) / (2 * len(other))}
    weights, alphas = np.zeros(PAIRS + BUCKETS + 1), np.zeros(len(rows))
    order = np.random.Generator(np.random.PCG64(1))
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            g, v, y = rows[i]
            slack = 1 - y * (weights[g] @ v + weights[-1])
            alpha = min(max(alphas[i] + slack / squares[i], 0), limits[y])
            if alpha != alphas[i]:
                weights[g] += (alpha - alphas[i]) * y * v
                weights[-1] += (alpha - alphas[i]) * y
                alphas[i] = alpha
    weights[:-1] /= norm
    return weights.astype(np.float32)


def _probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(-3 * margins, -50, 50)))


class LanguageModel:
    """A support vector machine for each family, and one for each two languages of a family."""

    def __init__(self, examples: dict[str, list[str]]):
        vectors = {lang: [_vector(t) for t in texts] for lang, texts in sorted(examples.items())}
        families = defaultdict(list)
        for lang in vectors:
            families[_FAMILY.get(lang.lower().split("-")[0].split("_")[0], lang)].append(lang)
        self.families = list(families.values())
        joined = [[v for lang in langs for v in vectors[lang]] for langs in self.families]
        self.machines: list[np.ndarray] = []
        if len(joined) > 1:
            self.machines = [_separate(own, [v for other in joined if other is not own for v in other]) for own in joined]
        self.within = [self._pairs([vectors[lang] for lang in langs]) for langs in self.families]

    def _pairs(self, classes: list) -> list[tuple[int, int, int]]:
        found = []
        for i, j in combinations(range(len(classes)), 2):
            found.append((i, j, len(self.machines)))
            self.machines.append(_separate(classes[i], classes[j]))
        return found

    @staticmethod
    def _vote(margins: np.ndarray, pairs: list[tuple[int, int, int]], classes: int) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes (ties: the larger sum of margins), and its weakest probability."""
        votes, worst = np.zeros((classes, margins.shape[1])), np.ones((classes, margins.shape[1]))
        for i, j, k in pairs:
            p = _probability(margins[k])
            for c, q in ((i, p), (j, 1 - p)):
                votes[c] += (q >= 0.5) + q / (2 * classes)
                worst[c] = np.minimum(worst[c], q)
        best = votes.argmax(axis=0)
        return best, worst[best, np.arange(margins.shape[1])]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language and the score (0 to 1) of each text."""
        raw, offsets = words.text_bytes(texts)
        langs, scores = [], np.zeros(len(texts))
        for a, b in words.row_chunks(offsets):
            langs += self._predict(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], scores[a:b])
        return langs, scores

    def _predict(self, raw: np.ndarray, offsets: np.ndarray, scores: np.ndarray) -> list[str]:
        n = len(offsets) - 1
        # Two blanks after each text keep its byte groups apart from the next text's.
        at = offsets + 2 * np.arange(n + 1)
        spaced = np.full(len(raw) + 2 * n + 1, 32, np.uint8)
        spaced[1 + np.arange(len(raw)) + 2 * np.repeat(np.arange(n), np.diff(offsets))] = raw
        pairs, triples = _grams(np.append(spaced, np.uint8(32)))
        length = np.diff(offsets)
        margins = np.array([np.add.reduceat(np.append(w[pairs] + w[triples], np.float32(0)), at[:-1], dtype=np.float64)
                            / np.maximum(length, 1) + w[-1] for w in self.machines]).reshape(-1, n)
        folded = _FOLD[spaced[1:]]
        letters = np.add.reduceat(np.append((folded >= ord("a")) & (folded <= ord("z")), False), at[:-1], dtype=np.int64)
        families = margins[:len(self.families)] if len(self.families) > 1 else np.full((1, n), np.inf)
        family, sure = families.argmax(axis=0), _probability(families.max(axis=0))
        out = np.full(n, UNDETERMINED, object)
        for f, langs in enumerate(self.families):
            lang, score = self._vote(margins, self.within[f], len(langs))
            own = family == f
            out[own] = np.array(langs, object)[lang[own]]
            scores[own] = (score * sure)[own]
        for i in np.flatnonzero(letters == 0):  # bytes above ASCII may be signs
            if not any(c.isalpha() for c in bytes(raw[offsets[i]:offsets[i + 1]]).decode()):
                out[i], scores[i] = UNDETERMINED, 0.0
        return out.tolist()


def _examples(docs: DataFrame, learn: Column, per_language: int) -> dict[str, list[str]]:
    """About ``per_language`` labelled texts of each language, chosen by a hash of doc_id."""
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = {r["lang"]: min(1.0, per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return {}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    examples = defaultdict(list)
    rows = labelled.where(draw < shares[F.col("lang")]).select("doc_id", "lang", "text").collect()
    for row in sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"])):
        if any(c.isalpha() for c in row["text"]):
            examples[row["lang"]].append(row["text"])
    return examples


def learn_languages(docs: DataFrame, learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on about ``per_language`` labelled texts of each language."""
    examples = _examples(docs, learn, per_language)
    return LanguageModel(examples) if examples else None


def learn_from_sound_labels(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                            confident: float = CONFIDENT_SCORE) -> tuple[LanguageModel | None, float]:
    """A model that learns from labels which other texts don't contradict, and the score below which a text is in none of its languages.

    Each third of the labelled texts is judged by a model of the other two. A label that this model contradicts with a score of
    ``confident`` is not learned from. All texts whose label it confirms reach the limit, which is lower the fewer they are.
    """
    examples = _examples(docs, F.lit(True), per_language)
    sound: dict[str, list[str]] = {lang: [] for lang in examples}
    confirmed = []
    for part in range(3):
        rest = {lang: [t for i, t in enumerate(texts) if i % 3 != part] for lang, texts in examples.items()}
        model = LanguageModel({lang: texts for lang, texts in rest.items() if texts})
        for lang, texts in examples.items():
            judged = texts[part::3]
            for text, guess, score in zip(judged, *model.predict(pa.array(judged, pa.string())), strict=True):
                if guess == lang:
                    confirmed.append(score)
                if guess == lang or score < confident or not rest[lang]:  # nothing else can confirm a language's only texts
                    sound[lang].append(text)
    sound = {lang: texts for lang, texts in sound.items() if texts}
    lowest = float(min(confirmed, default=0.0)) * len(confirmed) / (len(confirmed) + FEW_JUDGED)
    return LanguageModel(sound) if sound else None, lowest


def language_of(spark: SparkSession, text: Column, model: LanguageModel | None) -> Column:
    """The predicted language and score of a text, as a struct with lang_pred and score."""
    shared = spark.sparkContext.broadcast(model)  # bounded by the number of languages
    fields = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = shared.value.predict(texts) if shared.value \
            else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], fields=list(fields))

    return predict.asNondeterministic()(text)  # so that Spark doesn't repeat it for each use


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every text: doc_id, lang_pred and score, one row per input row.

    A null text or one without letters is ``und`` with score 0, as is every text when there was nothing to
    learn from. Only the text is looked at. Other columns of ``docs`` are ignored.
    """
    found = language_of(docs.sparkSession, F.col("text").cast("string"), model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), found.alias("found")).select("doc_id", "found.*")


def with_known_language(docs: DataFrame, model: LanguageModel | None, lowest: float,
                        confident: float = CONFIDENT_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text reaches the score ``lowest`` in some language, with all their columns.

    The prediction fills in a missing ``lang``, and replaces another one if its score is ``confident`` or higher.
    """
    found = docs.select(F.struct("*").alias("row"), language_of(docs.sparkSession, F.col("text"), model).alias("found")) \
        .where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= lowest))
    lang = F.when(F.col("row.lang").isNull() | (F.col("found.score") >= confident), F.col("found.lang_pred")) \
        .otherwise(F.col("row.lang"))
    return found.select(*[lang.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from two thirds of them; the rest is marked as held out."""
    docs = tables.read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs, ~held_out)
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
