"""The operators applied to the tables of a folder, each as fn(spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import archives, chat_format, decontamination, html_text, near_duplicates, packing, periodic_runs, quality_classifier, quality_rules, sharding, substring_dedup, toxicity, vector_search, whitening
from isotherm.llm.storage import stored
from isotherm.session import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into full sequences of 2048 tokens; a row per piece, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents").select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed, _ = sharding.shard(_table(spark, folder, "documents"))
    columns = ["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"]
    return placed.select(*columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark, and of which items."""
    found = decontamination.contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    columns = ["doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256")]
    return found.select(*columns, (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages of 35 words that occur again anywhere."""
    cut = substring_dedup.cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def quality_of_documents(spark: SparkSession, folder: str, most_labels: int = 50_000) -> DataFrame:
    """How likely each document is of good quality, by its text and its site, and whether it is toxic.

    toxic is a verdict of its own: kept speaks of quality only.  Both are
    trained on at most ``most_labels`` labels, drawn by a hash of the
    document's id, so that they can be sent to the texts.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    labels = _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "good", "toxic").limit(most_labels)
    labelled = docs.join(F.broadcast(drawn), "doc_id")
    model, words = quality_classifier.train(labelled), toxicity.train(labelled)
    found = quality_classifier.classified(toxicity.judged(docs, words), model)
    return found.select(*(c for c in found.columns if c not in ("p_toxic", "toxic")), "p_toxic", "toxic")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document, and whether it passes its own rules and those of its source."""
    docs = quality_rules.measured(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return quality_rules.judged(stored(docs.select("source", "n_lines", *columns), "measures")).select(*columns, "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The address and main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))


def converted_archives(spark: SparkSession, arcs: DataFrame) -> DataFrame:
    """Convert ARC files (name, content) to WARC and describe what the WARC files hold.

    The pages' ids travel in the HTTP header X-Page-Id; of equal payloads the
    page with the greatest id holds the payload.
    """
    page = F.regexp_extract(F.decode("http", "UTF-8"), r"\r\nX-Page-Id: (-?\d+)", 1).try_cast("long")
    folder = f"{scratch_dir(spark, 'warc')}/files"
    archives.write_warc(archives.read_arc(arcs).withColumn("page", page), folder, prefer="page")
    found = archives.read_warc(spark, folder).withColumn("page_id", page).drop("payload", "http")
    found = stored(found, "warc-records")
    first = found.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", F.col("first").alias("refers_to")]
    return found.join(first, "refers_to", "left").select(*columns)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and describe what can be read back from them."""
    df = chat_format.formatted(chat_format.linear_messages(turns))
    df = df.withColumns({"turns": chat_format.read_turns(F.col("formatted")), "learned": chat_format.learned_text(F.col("formatted"), F.col("loss_spans"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return df.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document (doc_id, text), the one with the most periods, and what is left without them.

    Of runs with equally many periods the first one counts, then the one with
    the smallest period.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    more = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = found.withColumn("best", F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), more))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along the eight directions of greatest variance, a row per vector and direction.

    Entries are rounded down to 1024ths and lifted by 100,000, so that sums are
    exact.  deviation is null where it exceeds a long.
    """
    rows, model = whitening.whiten(_table(spark, folder, "embeddings"), 8, 1024, 100_000)
    n, error = (model.n, model.error) if model else (0, 0.0)
    deviation = F.col("deviation").try_cast("long")
    return rows.select("vec_id", "component", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), "whitened", "explained", F.lit(error).alias("identity_error"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by inner product, of every embedding whose id 20 divides."""
    return vector_search.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20, 64)
