"""Named queries that run the corpus operators on a directory of ``documents``, ``labels`` and ``benchmark`` tables."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, size
from tillwise.llm.bpe import BpeCodec
from tillwise.llm.decontamination import Decontaminator
from tillwise.llm.frames import repartition_if_few_row_groups
from tillwise.llm.jaccard_join import JaccardJoin
from tillwise.llm.language import LanguageModel
from tillwise.llm.pseudonyms import pseudonymize
from tillwise.llm.quality import QualityModel
from tillwise.llm.toxicity import ToxicityModel
from tillwise.sources.tables import read_table

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tillwise.pseudonyms.secret"
_PUBLIC_DEMO_KEY = "a public key for trials"
_VOCABULARY_FILE = "word_bpe_49k.json"


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, along with the replaced spans."""
    pseudonymized_df = pseudonymize(
        _read_documents(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_pseudonyms"),
        "pseudonyms",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = _read_documents(spark, data_dir)
    is_holdout = _is_in_holdout_fold(2, of=4)
    return (
        LanguageModel.fit(docs.filter(~is_holdout))
        .predict(docs)
        .select("doc_id", is_holdout, "lang_pred", "score")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component of near-duplicates."""
    return JaccardJoin().components(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item, its similarity and its position."""
    return Decontaminator().matches(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = load_default_codec()
    return codec.decode(
        codec.encode(_read_documents(spark, data_dir), packed=True)
    ).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate its toxic sentences with a model trained on 75% of the labels."""
    docs = _read_documents(spark, data_dir)
    is_holdout = _is_in_holdout_fold(2, of=4)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return model.score(docs).select(
        "doc_id", is_holdout, "score", "predicted", "sentences"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    scored_df = train_quality_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_in_holdout_fold(0, of=5), "score", "predicted"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the classifier used by ``document_quality``."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_holdout_fold(0, of=5))
    return QualityModel.fit(_read_documents(spark, data_dir), labels)


def load_default_codec(tokenizer_dir: str | None = None) -> BpeCodec:
    """Load the lowercase BPE vocabulary with end-of-word markers from ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return BpeCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE)
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key.

    If it is unset, warn and fall back to a public demo key, which lets anyone reverse the pseudonyms.
    """
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_SETTING} is not set, so these pseudonyms are not secret",
        stacklevel=2,
    )
    return _PUBLIC_DEMO_KEY


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_row_groups(read_table(spark, data_dir, "documents"))


def _is_in_holdout_fold(fold: int, of: int) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
