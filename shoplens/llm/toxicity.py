"""Toxicity by nearest labelled examples.

A document is compared with labelled examples by the exact cosine of TF-IDF
vectors; the nearest ones vote, weighted by their similarity.  Terms are words
and word beginnings (so inflected insults match): all that go with either label
more often than chance explains.  The examples sit in an inverted index whose
posting lists are cut into blocks with a largest weight each, so most blocks are
skipped without changing the result.

A cosine says which examples a document resembles, not how much there is to
compare: one doubtful word looks like a page of them.  So a logistic curve turns
the votes, the weight of the terms and the length of the text into a
probability.  It is fitted on votes that each example gets from the others.

The examples are a bounded sample (``max_examples`` for each label); document
frequencies are counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.near_duplicates import shingle_sets
from shoplens.llm.storage import settle
from shoplens.llm.tokens import LETTER, SpanHasher, character_classes, chunks, code_points, owners, split_tokens

BEGINNINGS = (4, 5, 6, 7, 8)
BLOCK = 256
NEIGHBOURS = 15
#: A document is rejected from this score on.
REJECT_FROM = 0.7


def chunk_terms(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes and document indexes: every word, and its first 4 to 8 letters."""
    cp = code_points([text.lower() for text in run])
    starts, ends = split_tokens(cp, keep_spaces=False)
    words = character_classes()[cp[starts]] == LETTER
    starts, ends = starts[words], ends[words]
    docs, hasher, lengths = owners(cp, starts), SpanHasher(cp), ends - starts
    terms, of = [hasher(starts, ends)], [docs]
    for k in BEGINNINGS:
        longer = lengths > k
        terms.append(hasher(starts[longer], starts[longer] + k))
        of.append(docs[longer])
    return np.concatenate(terms), np.concatenate(of)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many toxic and clean examples each term stands."""
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for batch in batches:
        texts, toxic = batch.column("text").to_pylist(), np.array(batch.column("toxic").to_pylist(), dtype=np.int64)
        for first, run in chunks(texts):
            terms, docs = chunk_terms(run)
            pairs = np.unique(np.rec.fromarrays([terms, docs], names="term,doc"))
            found.append((pairs["term"], toxic[first + pairs["doc"]]))
    terms, labels = (np.concatenate(x) for x in zip(*found))
    distinct, at = np.unique(terms, return_inverse=True)
    ones = np.bincount(at, weights=labels, minlength=len(distinct)).astype(np.int64)
    alls = np.bincount(at, minlength=len(distinct)).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(distinct.view(np.int64)), pa.array(ones), pa.array(alls - ones)], names=["term", "toxic", "clean"]
    )


def _without_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """The examples of one label without copies: none is similar (0.75 of the shingles) to an earlier one that stays."""
    rows = rows.sort_values(["doc_id", "text"], ignore_index=True)
    places_of, grams = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for first, run in chunks(rows["text"].tolist()):
        docs, hashes = shingle_sets(run)
        places_of.append(first + docs)
        grams.append(hashes)
    docs, grams = np.concatenate(places_of), np.unique(np.concatenate(grams), return_inverse=True)[1]
    sizes = np.bincount(docs, minlength=len(rows))
    ends, by_gram = np.cumsum(sizes), docs[np.argsort(grams, kind="stable")]
    listed = np.bincount(grams)
    starts = np.cumsum(listed) - listed
    stays = np.ones(len(rows), dtype=bool)
    for i in range(len(rows)):
        if stays[i]:
            own = grams[ends[i] - sizes[i] : ends[i]]
            n = listed[own]
            places = np.repeat(starts[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            shared = np.bincount(by_gram[places], minlength=len(rows))
            stays[i + 1 :] &= (7 * shared < 3 * (sizes[i] + sizes))[i + 1 :]
    return rows[stays]


class BlockMaxIndex:
    """Exact top-k cosine over sparse vectors of bounded number and vocabulary."""

    def __init__(self, vectors: list[dict[int, float]], size: int):
        order = sorted(range(len(vectors)), key=lambda i: (sorted(vectors[i], key=lambda t: (-vectors[i][t], t)), i))
        self.ids = np.array(order, dtype=np.int64)
        blocks = max(1, -(-len(vectors) // BLOCK))
        self.top = np.zeros((size, blocks))
        lists: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for place, i in enumerate(order):
            for term, weight in vectors[i].items():
                block = place // BLOCK
                lists.setdefault((term, block), []).append((place % BLOCK, weight))
                self.top[term, block] = max(self.top[term, block], weight)
        self.lists = {k: (np.array([p for p, _ in v]), np.array([w for _, w in v])) for k, v in lists.items()}

    def nearest(self, vector: dict[int, float], k: int) -> list[tuple[float, int]]:
        """The k largest (cosine, example), ties to the smaller example; only examples sharing a term."""
        terms = sorted(vector)
        if not terms:
            return []
        bounds = np.array([vector[t] for t in terms]) @ self.top[terms]
        scores, ids = np.empty(0), np.empty(0, np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            least = scores[-1] if len(scores) == k else 0.0
            if bounds[block] <= 0 or bounds[block] < least - 1e-9:
                break
            sums = np.zeros(BLOCK)
            for t in terms:
                if (postings := self.lists.get((t, int(block)))) is not None:
                    sums[postings[0]] += vector[t] * postings[1]
            sums = np.round(sums, 12)
            hits = np.flatnonzero((sums > 0) & (sums >= least))
            if len(hits):
                scores, ids = np.append(scores, sums[hits]), np.append(ids, self.ids[block * BLOCK + hits])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
        return list(zip(scores.tolist(), ids.tolist()))


@dataclass
class ToxicityModel:
    terms: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex | None
    toxic: np.ndarray
    example_ids: np.ndarray
    weights: tuple[float, float]
    #: Intercept, and factors of the three numbers that ``votes`` returns.
    curve: np.ndarray

    def counts(self, texts: list[str | None]) -> list[dict[int, int]]:
        """How often each chosen term stands in each text."""
        out: list[dict[int, int]] = [{} for _ in texts]
        if not len(self.terms):
            return out
        for first, run in chunks(texts):
            terms, docs = chunk_terms(run)
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[at] == terms
            keys, n = np.unique(docs[known] * len(self.terms) + at[known], return_counts=True)
            for key, times in zip(keys.tolist(), n.tolist()):
                out[first + key // len(self.terms)][key % len(self.terms)] = times
        return out

    def vector(self, counts: dict[int, int]) -> tuple[dict[int, float], float]:
        """TF-IDF vector of length 1, and its length before."""
        raw = {t: (1 + np.log(n)) * self.idf[t] for t, n in counts.items()}
        norm = float(np.sqrt(sum(w * w for w in raw.values())))
        return {t: float(w / norm) for t, w in raw.items()} if norm else {}, norm

    def votes(self, counts: dict[int, int], characters: int, but: int | None = None) -> tuple[list[float], list[int]]:
        """Log odds of the votes, weight of the terms and log length of the text; and the examples that voted.

        The example with the id ``but`` has no vote.
        """
        vector, norm = self.vector(counts)
        near = self.index.nearest(vector, NEIGHBOURS + (but is not None)) if vector and self.index else []
        near = [(similarity, i) for similarity, i in near if self.example_ids[i] != but][:NEIGHBOURS]
        # Half a vote, mostly for clean, keeps the odds finite.
        toxic, clean = 0.05, 0.45
        for similarity, i in near:
            if self.toxic[i]:
                toxic += similarity * self.weights[1]
            else:
                clean += similarity * self.weights[0]
        return [float(np.log(toxic / clean)), norm, float(np.log1p(characters))], [int(self.example_ids[i]) for _, i in near]

    def score(self, counts: dict[int, int], characters: int) -> tuple[float, list[int]]:
        """Probability of a toxic text, and the examples that voted."""
        seen, voters = self.votes(counts, characters)
        return float(1 / (1 + np.exp(-np.clip(self.curve @ [1.0, *seen], -30, 30)))), voters


def fit_curve(seen: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight pull to zero: the intercept, then a factor for each column."""
    x, weights = np.column_stack([np.ones(len(seen)), seen]), weights * len(weights) / weights.sum()
    curve = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weights * (labels - chance)) - curve
        bend = (x * (weights * chance * (1 - chance))[:, None]).T @ x + np.eye(len(curve))
        step = np.linalg.solve(bend, slope)
        curve += step
        if np.abs(step).max() < 1e-9:
            break
    return curve


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 3000, min_gain: float = 15.0
) -> ToxicityModel:
    """Fit on at most ``max_examples`` labelled documents of each label.

    ``labels`` holds doc_id and toxic (0 or 1; rows with NULL are ignored).
    Every term counts whose log-likelihood ratio with the label reaches
    ``min_gain``; chance alone gets there once in 10,000 terms.  Without
    labelled examples every score is near 0.
    """
    labelled = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    picks = [labelled.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for k in (1, 0)]
    sample = picks[0].unionByName(picks[1])
    # Exact and near copies count once, or words found only in them would look like evidence.
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = settle(examples.groupBy("toxic").applyInPandas(_without_copies, examples.schema))
    counted = examples.select("text", "toxic").mapInArrow(_count_terms, "term long, toxic long, clean long")
    counted = counted.groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(F.lit(0.0))

    a, b, total = F.col("a"), F.col("b"), max(1, n1 + n0)
    share = (a + b) / F.lit(float(total))
    gain = 2 * (part(a, share * n1) + part(b, share * n0) + part(n1 - a, (1 - share) * n1) + part(n0 - b, (1 - share) * n0))
    top = counted.withColumn("gain", gain).where(F.col("gain") >= min_gain)
    terms = np.sort(np.array([r["term"] for r in top.collect()], dtype=np.int64).view(np.uint64))
    model = ToxicityModel(terms, np.ones(len(terms)), None, np.empty(0), np.empty(0), (1.0, 1.0), np.array([-20.0, 0.0, 0.0, 0.0]))

    @F.pandas_udf("struct<terms:array<int>,times:array<int>>")
    def chosen(texts: pd.Series) -> pd.DataFrame:
        found = model.counts(texts.tolist())
        return pd.DataFrame({"terms": [list(c) for c in found], "times": [list(c.values()) for c in found]})

    if len(terms):
        seen = docs.select(F.explode(chosen("text")["terms"]).alias("term")).groupBy("term").count().collect()
        frequency = np.zeros(len(terms))
        for row in seen:
            frequency[row["term"]] = row["count"]
        model.idf = np.log((docs.count() + 1) / (frequency + 1)) + 1
    rows = examples.select("doc_id", "toxic", chosen("text").alias("c")).orderBy("doc_id").collect()
    weights = (totals.get(0, 0) / max(1, n0), totals.get(1, 0) / max(1, n1))
    rows = [r for r in rows if r["c"]["terms"]]
    vectors = [model.vector(dict(zip(r["c"]["terms"], r["c"]["times"])))[0] for r in rows]
    model.index = BlockMaxIndex(vectors, len(terms)) if rows else None
    model.toxic = np.array([r["toxic"] for r in rows], dtype=np.int64)
    model.example_ids = np.array([r["doc_id"] for r in rows], dtype=np.int64)
    model.weights = weights

    @F.pandas_udf("array<double>")
    def from_others(ids: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([model.votes(c, len(text or ""), but=i)[0] for i, text, c in zip(ids, texts, model.counts(texts.tolist()))])

    judged = examples.select("toxic", from_others("doc_id", "text").alias("seen")).toPandas()
    if len(judged):
        judged = judged.sort_values(["toxic", "seen"], ignore_index=True, key=lambda c: c.map(str))
        labels_of = judged["toxic"].to_numpy(np.int64)
        model.curve = fit_curve(np.array(judged["seen"].tolist()), labels_of, np.array(weights)[labels_of])
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add a struct column: ``score`` (0 to 1) and ``evidence``, the ids of the examples that voted.

    Whole texts are read.  NULL and empty texts are scored as texts without any
    chosen term.  An existing column of that name is replaced.
    """

    @F.pandas_udf("struct<score:double,evidence:array<long>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        scores = [model.score(c, len(text or "")) for text, c in zip(texts, model.counts(texts.tolist()))]
        return pd.DataFrame({"score": [s for s, _ in scores], "evidence": [e for _, e in scores]})

    return docs.withColumn(column, judged("text"))


def held_out(key: str = "doc_id") -> Column:
    """Rows kept for evaluation: a third of the documents, by the checksum of their id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out third of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = with_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"),
        (score >= REJECT_FROM).cast("int").alias("predicted"), F.col("toxicity.evidence").alias("evidence"),
    )
