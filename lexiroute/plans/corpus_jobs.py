"""Word-statistics jobs over the exam corpus (``exam_files``, ``exam_lines``, ``stopwords``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.operators import text
from lexiroute.operators.measurements import measurements
from lexiroute.operators.passages import shared_passages
from lexiroute.operators.questions import is_question, question_bank
from lexiroute.operators.sequences import closed_sequences
from lexiroute.operators.spelling import likely_misspellings
from lexiroute.session import scratch_path
from lexiroute.sources import corpus
from lexiroute.sources.tables import read_table, stored


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exam_files")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_lines(_files(spark, tables_dir), read_table(spark, tables_dir, "exam_lines"))


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stopwords")


def _tokens(spark: SparkSession, tables_dir: str, keep=("file_id", "collection", "line_no")) -> DataFrame:
    return text.tokenize(_lines(spark, tables_dir), keep=keep)


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct corpus line with its file's path, collection and year, verbatim."""
    return _lines(spark, tables_dir)


def read_corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exam file with its whole text; files without lines get ''."""
    return corpus.corpus_documents(_files(spark, tables_dir), read_table(spark, tables_dir, "exam_lines"))


def read_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list verbatim, one row per distinct entry."""
    return corpus.stopword_list(_stop(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of every distinct corpus line with their position in the line."""
    return _tokens(spark, tables_dir).select("file_id", "collection", "line_no", "pos", "word")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens whose word matches no stop-list entry exactly."""
    return text.remove_stopwords(_tokens(spark, tables_dir), _stop(spark, tables_dir)).select(
        "file_id", "collection", "line_no", "pos", "word")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per collection, stop words included."""
    return text.word_counts(_tokens(spark, tables_dir)).select(
        "collection", "word", F.col("count").cast("bigint").alias("count"))


def word_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per collection and exam year."""
    toks = _tokens(spark, tables_dir, keep=("file_id", "collection", "year", "line_no"))
    return text.word_counts(toks, ("collection", "year")).select("collection", "year", "word", "count")


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words per collection, with and without the empty token a naive split adds."""
    lines = _lines(spark, tables_dir)
    counts = text.word_counts(text.tokenize(lines))
    return text.vocabulary_size(lines, counts)


def total_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token total per collection of exam_files, 0 when it has none."""
    counts = text.word_counts(_tokens(spark, tables_dir))
    return text.total_words(counts, _files(spark, tables_dir))


def rank_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole vocabulary of each collection, ranked by count then word."""
    counts = text.word_counts(_tokens(spark, tables_dir))
    return text.rank_words(counts).select("collection", "word", "count", "rank")


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent non-stop words of each collection."""
    nonstop = text.remove_stopwords(_tokens(spark, tables_dir), _stop(spark, tables_dir))
    return text.top_words(text.word_counts(nonstop), k).select("collection", "rank", "word", "count")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (collection, word): number and share of the collection's files containing it."""
    return text.document_frequency(_tokens(spark, tables_dir), _files(spark, tables_dir))


def stopword_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: tokens, stop-word tokens and their share."""
    counts = text.word_counts(_tokens(spark, tables_dir))
    return text.stopword_share(counts, _stop(spark, tables_dir))


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per file, its k most frequent non-stop words."""
    nonstop = text.remove_stopwords(_tokens(spark, tables_dir), _stop(spark, tables_dir))
    return text.top_words_per_file(nonstop, k)


def tfidf_top_terms(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per file, its k most characteristic non-stop words by tf-idf within the collection."""
    nonstop = text.remove_stopwords(_tokens(spark, tables_dir), _stop(spark, tables_dir))
    return text.tfidf_top_terms(nonstop, _files(spark, tables_dir), k)


def vocabulary_growth_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection and exam year: new words and the cumulative vocabulary size."""
    toks = _tokens(spark, tables_dir, keep=("file_id", "collection", "year", "line_no"))
    return text.vocabulary_growth_by_year(toks, _files(spark, tables_dir))


def collection_vocabulary_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words used in exactly one of the collections cf and cp, with their count there."""
    return text.collection_vocabulary_difference(text.word_counts(_tokens(spark, tables_dir)))


def repeated_lines_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed line texts that occur in two or more exam files."""
    lines = corpus.distinct_lines(read_table(spark, tables_dir, "exam_lines"))
    return text.repeated_lines_across_files(lines)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per collection and exam year (HyperLogLog++)."""
    toks = _tokens(spark, tables_dir, keep=("file_id", "collection", "year", "line_no"))
    return text.approx_distinct_words(toks)


def corpus_ingest_resumable(spark: SparkSession, tables_dir: str, target: str | None = None,
                            n_batches: int = 4) -> DataFrame:
    """Load the corpus into a line table in landing order, exactly once per line,
    resuming after the last committed batch when run again on the same target."""
    from lexiroute.plans.incremental import load_corpus_resumable
    from lexiroute.session import scratch_path

    return load_corpus_resumable(spark, _files(spark, tables_dir), read_table(spark, tables_dir, "exam_lines"),
                                 target or scratch_path(spark, "corpus-load"), n_batches)


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words above 0.1% of a collection's tokens, from bounded-memory per-task summaries."""
    return text.approx_frequent_words(_tokens(spark, tables_dir))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each pair of consecutive words within a line, per collection."""
    return text.bigram_counts(_lines(spark, tables_dir))


def run_corpus_word_job(spark: SparkSession, tables_dir: str, out_dir: str, k: int = 10) -> DataFrame:
    """The whole word-statistics job: read each collection's lines, load the stop list
    verbatim, and write under ``out_dir`` the ranked word table (``words``), the
    per-collection vocabulary size and token total (``sizes``) and the top k non-stop
    words (``top_words``).  Returns the ranked word table read back."""
    lines = _lines(spark, tables_dir)
    counts = text.word_counts(text.tokenize(lines))
    report = text.word_report(counts, _stop(spark, tables_dir), k)
    report.write.mode("overwrite").parquet(f"{out_dir}/words")
    words = spark.read.parquet(f"{out_dir}/words")
    sizes = words.groupBy("collection").agg(F.count(F.lit(1)).alias("n_distinct"),
                                            F.sum("count").cast("bigint").alias("n_total"))
    sizes.write.mode("overwrite").parquet(f"{out_dir}/sizes")
    (words.where(F.col("top_rank").isNotNull())
          .select("collection", F.col("top_rank").alias("rank"), "word", "count")
          .write.mode("overwrite").parquet(f"{out_dir}/top_words"))
    return words


def corpus_word_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: every word ranked by count, stop-word flag and top-ten rank."""
    from lexiroute.session import scratch_path

    return run_corpus_word_job(spark, tables_dir, scratch_path(spark, "word-report"))


def collection_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each word sets the collections cf and cp apart."""
    return text.collection_keywords(text.word_counts(_tokens(spark, tables_dir)))


def exam_question_bank(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every question of the exam papers with its number and case text, written as a table."""
    target = target or scratch_path(spark, "question-bank")
    question_bank(_lines(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def copied_exam_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 20 or more words that stand in several exam papers, each with all its places."""
    return shared_passages(_lines(spark, tables_dir))


def exam_measurements(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every clinical value with its unit in the exam papers, written as a table."""
    target = target or scratch_path(spark, "measurements")
    measurements(_lines(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def misspelt_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare words one letter away from a word at least 20 times as frequent, as likely misspellings."""
    return likely_misspellings(stored(text.word_counts(_tokens(spark, tables_dir), []), "words"))


def question_word_sequences(spark: SparkSession, tables_dir: str, min_support: float = 0.05) -> DataFrame:
    """Words that follow each other in many exam questions, per collection, as closed sequences."""
    keys = ["file_id", "collection", "line_no"]
    questions = stored(_lines(spark, tables_dir).where(is_question(F.col("text"))).select(*keys, "text"), "questions")
    tokens = text.remove_stopwords(text.tokenize(questions), _stop(spark, tables_dir)).groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "word"))), lambda t: t["word"]).alias("words"))
    worded = questions.join(tokens, keys, "left").select("collection", F.coalesce("words", F.array().cast("array<string>")).alias("words"))
    return closed_sequences(worded, min_support)
