"""Text quality by a factorisation machine over words, structure and metadata.

Each distinct word is hashed to a feature, weighed so that long texts don't
outweigh short ones.  The shares of capitals, symbols, digits and repeated words,
the length of words and numeric columns of metadata are features of their own.
The model has a weight for each feature and a short vector for the interaction
of each pair, ``<v_i, v_j> x_i x_j``.  All pairs together cost linear time, as
their sum is half of ``|sum v_i x_i|^2 - sum |v_i x_i|^2``.

It learns from at most TRAINING_DOCUMENTS labelled documents, the first in the
order of a hash.  Features are made and texts are scored where they are read.

Defined cases: a null text is empty, and its shares are zero; missing metadata
counts as zero; labels other than 0 and 1 are left out, and of a document's
different labels the smaller counts; without labels of both kinds every score is
the share of good ones, or 0.5 without any; repeated rows are scored alike; an
empty table stays empty; columns starting with an underscore are not passed in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectio.session import materialise

TRAINING_DOCUMENTS = 10_000
HASHED_WORDS = 1 << 14
NUMBER_STEPS = 12
FACTORS = 4
STEPS, STEP_SIZE = 40, 0.1
THRESHOLD = 0.5
# Training is a short loop over few rows, so few partial sums go to the driver.
_TRAINING_PARTS = 4


def structure(text: Column, words: Column) -> dict[str, Column]:
    """Numbers between 0 and about 1 that say how a text is built; roots spread the small shares."""
    characters, n_words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
    kept = lambda others: F.sqrt(F.length(F.regexp_replace(text, others, "")) / characters)
    same = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: a.eqNullSafe(b))
    return {
        "capitals": kept(r"[^\p{Lu}]+"),
        "symbols": kept(r"[\p{L}\p{N}\s]+"),
        "digits": kept(r"[^0-9]+"),
        "marks": F.sqrt(F.size(F.filter(words, lambda w: ~w.rlike(r"[\p{L}\p{N}]"))) / n_words),
        "doubled": F.sqrt(F.size(F.filter(same, lambda s: s)) / n_words),
        "repeats": 1 - F.size(F.array_distinct(words)) / n_words,
        "word_length": F.log1p(characters / n_words) / 5,
        "length": F.log1p(F.length(text)) / 15,
    }


def with_features(docs: DataFrame, metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the vector ``features``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("_words", F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != ""))
    numbers = structure(text, F.col("_words"))
    numbers |= {f"meta_{c}": F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) / 15 for c in metadata}
    rows = rows.withColumn("_numbers", F.array(*numbers.values()))
    # One feature for each step of a number, so that the model can weigh its ranges apart.
    reached = lambda x: F.least((x * NUMBER_STEPS).cast("int"), F.lit(NUMBER_STEPS - 1))
    steps = F.transform("_numbers", lambda x: F.transform(F.sequence(F.lit(0), F.lit(NUMBER_STEPS - 1)), lambda s: (s == reached(x)).cast("double")))
    rows = rows.withColumn("_steps", array_to_vector(F.flatten(steps)))
    # Without the hint the assembler would read a row to learn the size.
    size = len(numbers) * NUMBER_STEPS
    rows = VectorSizeHint(inputCol="_steps", size=size, handleInvalid="optimistic").transform(rows)
    rows = HashingTF(numFeatures=HASHED_WORDS, binary=True, inputCol="_words", outputCol="_hashed").transform(rows)
    rows = Normalizer(p=1.0, inputCol="_hashed", outputCol="_weighed").transform(rows)
    joined = VectorAssembler(inputCols=["_weighed", "_steps"], outputCol="features").transform(rows)
    return joined.select(*docs.columns, "features")


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> FMClassificationModel | float:
    """A model of the label (``doc_id``, ``quality``) of ``docs``, or the share of good documents if all are alike."""
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("_label"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = with_features(docs.join(F.broadcast(chosen), "doc_id"), metadata).select("_label", "features")
    rows = materialise(rows.repartition(_TRAINING_PARTS))
    n, good = rows.agg(F.count("_label"), F.sum("_label")).first()
    if not good or good == n:
        return good / n if n else 0.5
    learner = FMClassifier(labelCol="_label", factorSize=FACTORS, maxIter=STEPS, stepSize=STEP_SIZE, regParam=1e-5, seed=1)
    return learner.fit(rows)


def with_score(docs: DataFrame, model: FMClassificationModel | float, metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``score``, from 0 for bad to 1 for good texts."""
    if isinstance(model, float):
        return docs.withColumn("score", F.lit(model))
    scored = model.setProbabilityCol("_probability").transform(with_features(docs, metadata))
    return scored.select(*(c for c in docs.columns if c != "score"), vector_to_array("_probability")[1].alias("score"))


def held_out() -> Column:
    """A third of the documents, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> DataFrame:
    """Score every document with a model of the labelled ones not held out: doc_id, held_out, score, predicted."""
    docs = docs.select("doc_id", "text", *metadata)
    scored = with_score(docs, train(docs.where(~held_out()), labels, metadata), metadata)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
