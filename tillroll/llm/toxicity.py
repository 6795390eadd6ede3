"""Toxicity scores from how well two zstandard dictionaries compress a text.

One dictionary is made of ordinary text; the other puts after it the words
that mark toxic documents. Both compress a text's rarer words in windows. Where
only the toxic dictionary finds matches, its output is shorter, and a few
calibrated weights turn the largest differences of a document into a score
between 0 and 1. Matches reach inside words, so unseen endings of a known stem
count as well.

A reference to a dictionary takes about as many bytes as a short word, so plain
text would hide a short insult. Windows and dictionaries are therefore made of
two-byte codes for neighbouring letters (``codes``), so a known word saves more.

The dictionaries and weights are fitted on a bounded sample of labelled
documents (``MOST_TOXIC``, ``MOST_ORDINARY``, ``LONGEST``); every text is then
scored whole. Null and empty texts get the score of a text without any
evidence. Without toxic examples to learn from, all scores are 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_texts
from tillroll.llm.storage import saved

#: Labelled documents of each kind to learn from, and the characters the longest of them may have.
MOST_TOXIC, MOST_ORDINARY, LONGEST = 2500, 6000, 20_000
#: Frequent words, left out of the windows, and the next most frequent, which make up the ordinary dictionary.
COMMON_WORDS, DICTIONARY_WORDS = 3000, 6000
#: A toxic word has so many different words after it per toxic document, so copies of one text don't make one,
FOLLOWERS, LEAST_FOLLOWERS = 0.008, 5
#: and is in so many times more toxic than ordinary documents.
TIMES_MORE = 10
WINDOW_WORDS, LEVEL = 4, 12
#: Ordinary documents weigh so many times what toxic ones do in the calibration, all taken together.
CAUTION = 1.5


@dataclass(frozen=True)
class Model:
    common: frozenset[bytes]
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def codes(words: list[bytes]) -> bytes:
    """Two bytes for each byte of the words, and for the space after each, mixed from it and the one before."""
    text = np.frombuffer(b" ".join([b"", *words, b""]), dtype=np.uint8).astype("<u2")
    mixed = (text[:-1] * 256 + text[1:]) * 40503  # wraps at 2**16
    return (mixed ^ mixed >> 7).tobytes()


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes):
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False,
                                    write_dict_id=False).compress


def evidence(texts: Iterable[bytes], model: Model) -> np.ndarray:
    """Per text, what the weights apply to: 1, its three largest differences, their sum, the number of windows."""
    ordinary, toxic = _compressor(model.ordinary), _compressor(model.toxic)
    rows = []
    for text in texts:
        words = [word for word in dict.fromkeys(words_of(text)) if word not in model.common]
        coded = codes(words)
        ends = [0, *accumulate(2 * len(word) + 2 for word in words)]
        cuts = [*ends[:-1:WINDOW_WORDS], ends[-1]]
        windows = [coded[first:end] for first, end in zip(cuts, cuts[1:])]
        gains = sorted((len(ordinary(window)) - len(toxic(window)) for window in windows), reverse=True)
        first, second, third = (gains + [0, 0, 0])[:3]
        rows.append((1.0, first, second, third, sum(gains) / np.sqrt(1 + len(gains)), np.log1p(len(gains))))
    return np.array(rows, dtype=float).reshape(-1, 6)


def calibrate(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method."""
    share = np.where(toxic, 1 / max(toxic.sum(), 1), CAUTION / max((~toxic).sum(), 1)) * len(toxic) / (1 + CAUTION)
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features.T * (share * chance * (1 - chance))) @ features + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, features.T @ (share * (toxic - chance)) - penalty * weights)
    return tuple(weights.tolist())


def fit(toxic: list[bytes], ordinary: list[bytes]) -> Model | None:
    """A model from example texts; a third of them calibrate what the others teach."""
    toxic, ordinary = list(dict.fromkeys(toxic)), list(dict.fromkeys(ordinary))
    if not toxic or not ordinary:
        return None
    taught = [[text for i, text in enumerate(texts) if i % 3 or len(texts) < 3] for texts in (toxic, ordinary)]
    in_toxic, in_ordinary = (Counter(word for text in texts for word in set(words_of(text))) for texts in taught)
    followers = defaultdict(set)
    for text in taught[0]:
        words = words_of(text)
        for word, following in zip(words, [*words[1:], b""]):
            followers[word].add(following)
    least = max(LEAST_FOLLOWERS, FOLLOWERS * len(taught[0]))
    rate = TIMES_MORE * len(taught[0]) / len(taught[1])
    marks = [word for word, count in in_toxic.most_common()
             if len(followers[word]) >= least and count > rate * (in_ordinary[word] + 0.5)]
    frequent = [word for word, _ in in_ordinary.most_common(COMMON_WORDS + DICTIONARY_WORDS)]
    filler = codes(frequent[COMMON_WORDS:][::-1] or frequent)
    model = Model(frozenset(frequent[:COMMON_WORDS]) - set(marks), filler, filler + codes(marks[::-1]), ())
    kept_back = [[text for i, text in enumerate(texts) if not i % 3 or len(texts) < 3] for texts in (toxic, ordinary)]
    features = evidence([text for texts in kept_back for text in texts], model)
    return Model(model.common, model.ordinary, model.toxic,
                 calibrate(features, np.arange(len(features)) < len(kept_back[0])))


def score(texts: Iterable[bytes], model: Model | None) -> np.ndarray:
    texts = list(texts)
    if model is None:
        return np.zeros(len(texts))
    return 1 / (1 + np.exp(-np.clip(evidence(texts, model) @ np.array(model.weights), -30, 30)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from learning: by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def learn(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit a model on labelled documents that aren't held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null for unknown). A
    hash of the id picks the documents, so any run picks the same ones. Equal
    texts teach once, however many rows hold them.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    short = F.length(docs["text"]) <= LONGEST
    samples = []
    for toxic, most in ((1, MOST_TOXIC), (0, MOST_ORDINARY)):
        chosen = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        samples.append(chosen)
    chosen = samples[0].unionByName(samples[1])  # at most MOST_TOXIC + MOST_ORDINARY ids
    rows = docs.where(short).select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = saved(rows.select("text", "toxic").distinct(), "toxicity-examples")  # an id may have any number of texts
    toxic, ordinary = ([bytes(row.text) for row in texts.where(F.col("toxic") == kind)
                        .orderBy(F.xxhash64("text"), "text").limit(most).collect()]
                       for kind, most in ((1, MOST_TOXIC), (0, MOST_ORDINARY)))
    return fit(toxic, ordinary)


def score_documents(docs: DataFrame, model: Model | None, threshold: float = 0.7) -> DataFrame:
    """Per document: whether it was held out, its score, and 1 where that reaches ``threshold``."""

    def kernel(texts: list[bytes | None]) -> list:
        scores = score([text or b"" for text in texts], model)
        return [scores, (scores >= threshold).astype(np.int32)]

    scored = map_texts(docs, kernel, "score double, predicted int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
