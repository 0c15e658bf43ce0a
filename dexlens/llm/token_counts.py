"""Token counts of documents, kept in a table so that no text is encoded twice.

A text is known by the SHA-256 of its bytes, a tokenizer by that of its vocabulary file
and library version. Documents are joined with the stored counts on these digests; only
texts without one are encoded, each once, and their counts are appended for later runs.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dexlens.llm.encoding import Encoder
from dexlens.plans.tables import read_or_empty
from dexlens.session import checkpoint_root

COUNTS = StructType().add("digest", "binary").add("n_tokens", "long").add("tokenizer", "string")
#: Up to this many new digests (some 2 MB) are sent to the tasks that read the texts; beyond it texts move to them.
BROADCAST_DIGESTS = 20_000


def tokenizer_digest(path: str) -> str:
    """Names the vocabulary in ``path`` together with the version of the library that applies it."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as file:
        return hashlib.sha256(f"{library} {version(library)}\n".encode() + file.read()).hexdigest()


@lru_cache(maxsize=1)
def token_counter(path: str):
    """A function from a text to its number of tokens, as the vocabulary's library gives them by default.

    No begin, end or other tokens are added. Strings of special tokens inside a text count as those tokens.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda text: len(pieces.encode(text))
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    whole.no_truncation()
    whole.no_padding()
    ids = lambda text: whole.encode(text, add_special_tokens=False).ids
    by_word = Encoder(path, keeps_space=ids(" a") != ids("a"))
    special = [token.content for token in whole.get_added_tokens_decoder().values()]

    def count(text: str) -> int:
        return len(ids(text)) if any(s in text for s in special) else len(by_word.encode(text)) // 4

    return count


def _stored(spark, cache: str, tokenizer: str) -> DataFrame:
    """One count per digest; two runs at once may both have added it."""
    counts = read_or_empty(spark, cache, COUNTS).where(F.col("tokenizer") == tokenizer)
    return counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, path: str, cache: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``; ``cache`` is the folder of the stored counts.

    A null text counts as an empty one, with no tokens. Repeated rows and null ids are
    kept as they are. Other columns are not read, so their names do not matter.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    tokenizer = tokenizer_digest(path)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    known = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).checkpoint()

    new = known.select("digest").distinct().join(_stored(spark, cache, tokenizer), "digest", "left_anti").checkpoint()
    few = new.count() <= BROADCAST_DIGESTS
    missed = texts.join(F.broadcast(new), "digest", "left_semi") if few else texts
    missed = missed.select("digest", "text").dropDuplicates(["digest"])
    missed = missed if few else missed.join(new, "digest", "left_semi")

    def encode(batches):
        count = token_counter(path)
        for batch in batches:
            counts = [count(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    counted = missed.mapInArrow(encode, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(tokenizer))
    counted.write.partitionBy("tokenizer").mode("append").parquet(cache)
    return known.join(_stored(spark, cache, tokenizer), "digest").select("doc_id", "n_bytes", "n_tokens")
