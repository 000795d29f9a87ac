"""Default inputs and settings shared by the built-in queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from deskgauge.llm import bpe, mixing

TOKENIZER_NAME = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    return bpe.encode_documents(
        documents, get_default_tokenizer_path(), decode=True
    ).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def sample_default_mix(documents: DataFrame) -> DataFrame:
    """Sample a data mix 1.5 times the size of the corpus, using each document at most twice."""
    inventory = mixing.build_document_inventory(documents)
    weights = mixing.assign_round_robin_weights(inventory, SOURCE_WEIGHTS)
    return mixing.draw(
        inventory,
        mixing.compute_source_targets(inventory, weights, MIX_BUDGET, MAX_COPIES),
    )
