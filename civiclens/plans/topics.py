"""Topic-model jobs over forum titles.

* corpus: cleaned, tokenized titles of enriched records with at least five words.
* scopes: every document counts in its city's ``all`` scope and in the scope of its crime category.
* vocabulary: document frequency and total count of each term per scope, from one partially aggregated
  group-by; the 500 most frequent qualifying terms are kept.
* topics: one LDA per fitted scope. Each pass over the documents is one distributed aggregation for all
  scopes. Only vocabularies (500 terms per scope) and the topics' weights for them reach the driver.
* report: the topic table laid out as numbered text lines.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclens.functions.columns import clean_topic_text
from civiclens.operators.lookup import lookup
from civiclens.operators.relational import top_k
from civiclens.operators.topic_model import fit_topics
from civiclens.plans import posts as P
from civiclens.session import materialize, use_utc
from civiclens.sources.sinks import publish, write_csv, write_text_report
from civiclens.sources.tables import Tables

MIN_WORDS = 5
MIN_SCOPE_DOCS = 20
MIN_DOC_FREQ = 2
MAX_DOC_SHARE = 0.95
VOCAB_SIZE = 500
SEED = 42
PASSES = 20
TOPICS = {"all": 5, "category": 3}
TOP_WORDS = {"all": 10, "category": 8}
DOC_KEY = ("source_file", "file_pos")

TOPIC_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("topic", T.IntegerType()),
    T.StructField("top_words", T.StringType()),
    T.StructField("n_posts", T.LongType()),
])


def corpus_from(enriched: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Titles of five or more words, with the words that aren't stop terms in order, repeats kept."""
    stops = lookup(stop_terms.select(F.col("term").alias("key"), F.lit(True).alias("value")).distinct())
    docs = enriched.select(*DOC_KEY, "city", "crime_category",
                           clean_topic_text("title").alias("clean_text"))
    docs = docs.withColumn("_words", F.filter(F.split("clean_text", " "), lambda w: w != ""))
    return docs.where(F.size("_words") >= MIN_WORDS).select(
        *DOC_KEY, "city", "crime_category", "clean_text",
        F.filter("_words", lambda w: stops(w).isNull()).alias("tokens"))


def scoped(corpus: DataFrame) -> DataFrame:
    """One row per document and scope: ``all`` and ``category_<crime_category>``."""
    scopes = F.array(F.lit("all"), F.concat(F.lit("category_"), F.col("crime_category")))
    return corpus.select(*DOC_KEY, "city", F.explode(scopes).alias("scope"), "tokens") \
        .where(F.col("scope").isNotNull())


def scope_counts(scoped_docs: DataFrame) -> DataFrame:
    return scoped_docs.groupBy("city", "scope").agg(F.count(F.lit(1)).alias("n_posts"))


def vocabulary_from(scoped_docs: DataFrame, counts: DataFrame) -> DataFrame:
    words = scoped_docs.select("city", "scope", "tokens", F.posexplode("tokens").alias("_at", "term"))
    # a term's first place in a title stands for the document
    first = F.array_position("tokens", F.col("term")) == F.col("_at") + 1
    terms = words.groupBy("city", "scope", "term").agg(
        F.count_if(first).alias("doc_freq"), F.count(F.lit(1)).alias("total"))
    # one row per city and scope
    sized = F.broadcast(counts.where(F.col("n_posts") >= MIN_SCOPE_DOCS))
    ok = (terms.join(sized, ["city", "scope"])
          .where((F.col("doc_freq") >= MIN_DOC_FREQ)
                 & (F.col("doc_freq") <= F.lit(MAX_DOC_SHARE) * F.col("n_posts"))))
    ranked = top_k(ok, ["city", "scope"], [F.desc("total"), F.asc("term")], VOCAB_SIZE, "_rank")
    return ranked.select("city", "scope", "term", (F.col("_rank") - 1).cast("int").alias("term_index"),
                         F.col("doc_freq").cast("bigint"), F.col("total").cast("bigint"))


def scope_sizes_from(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    vsize = vocabulary.groupBy("city", "scope").agg(F.count(F.lit(1)).alias("vocabulary"))
    return (counts.join(vsize, ["city", "scope"], "left")
            .select("city", "scope", F.col("n_posts").cast("bigint"),
                    F.coalesce("vocabulary", F.lit(0)).cast("bigint").alias("vocabulary"))
            .withColumn("fitted", (F.col("n_posts") >= MIN_SCOPE_DOCS) & (F.col("vocabulary") > 0)))


def _kind(scope: str) -> str:
    return "all" if scope == "all" else "category"


def top_words(weights: np.ndarray, vocab: list[str], n: int) -> list[str]:
    """The ``n`` heaviest words of each topic, joined."""
    share = weights / weights.sum(axis=1, keepdims=True)
    return [", ".join(vocab[i] for i in np.argsort(-row, kind="stable")[:n]) for row in share]


class TopicRun:
    """Corpus, scopes and vocabulary of one folder, each computed once."""

    def __init__(self, tables: Tables):
        use_utc(tables.spark)
        self.spark, self.tables = tables.spark, tables
        self._corpus: DataFrame | None = None
        self._scoped: DataFrame | None = None
        self._vocab: DataFrame | None = None

    def corpus(self) -> DataFrame:
        if self._corpus is None:
            enriched = P.base_enrichment(P.merged_from(self.tables), self.tables.keyword_rules)
            self._corpus = corpus_from(enriched, self.tables.stop_terms)
        return self._corpus

    def scoped(self) -> DataFrame:
        if self._scoped is None:
            # a large scope is split over several tasks
            dealt = scoped(self.corpus()).hint("rebalance", "city", "scope")
            self._scoped = materialize(dealt, "topic-scopes", ("city", "scope"))
        return self._scoped

    def vocabulary(self) -> DataFrame:
        if self._vocab is None:
            self._vocab = materialize(vocabulary_from(self.scoped(), scope_counts(self.scoped())),
                                      "topic-vocabulary")
        return self._vocab

    def scope_sizes(self) -> DataFrame:
        return scope_sizes_from(scope_counts(self.scoped()), self.vocabulary())

    def topics(self) -> DataFrame:
        fitted = self.scope_sizes().where("fitted").select("city", "scope", "n_posts").collect()
        vocab: dict[tuple[str, str], list[str]] = {}
        # at most 500 terms per fitted scope
        for r in (self.vocabulary().groupBy("city", "scope")
                  .agg(F.array_sort(F.collect_list(F.struct("term_index", "term"))).alias("v"))
                  .collect()):
            vocab[(r.city, r.scope)] = [x.term for x in r.v]
        sizes = {(r.city, r.scope): r.n_posts for r in fitted}
        if not sizes:
            return self.spark.createDataFrame([], TOPIC_SCHEMA)
        weights = fit_topics(self.scoped(), ("city", "scope"), {key: vocab[key] for key in sizes},
                             {key: TOPICS[_kind(key[1])] for key in sizes}, SEED, PASSES)
        rows = [(*key, number, words, n) for key, n in sizes.items() for number, words in enumerate(
            top_words(weights[key], vocab[key], TOP_WORDS[_kind(key[1])]), 1)]
        return self.spark.createDataFrame(rows, TOPIC_SCHEMA)


def report_lines_from(topics: DataFrame) -> DataFrame:
    """Heading, scope and topic lines, numbered in city, scope, topic order."""
    scopes = topics.select("city", "cluster", "n_posts").distinct()
    heads = topics.select("city").distinct().select(
        "city", F.lit("").alias("_scope"), F.lit(-1).alias("_topic"),
        F.concat(F.upper("city"), F.lit(":")).alias("line"))
    scope_lines = scopes.select(
        "city", F.col("cluster").alias("_scope"), F.lit(0).alias("_topic"),
        F.format_string("  %s (%d posts)", F.col("cluster"), F.col("n_posts")).alias("line"))
    topic_lines = topics.select(
        "city", F.col("cluster").alias("_scope"), F.col("topic").alias("_topic"),
        F.format_string("    Topic %d: %s", F.col("topic"), F.col("top_words")).alias("line"))
    lines = heads.unionByName(scope_lines).unionByName(topic_lines)
    # the report has a few lines per city, scope and topic: a global order is cheap
    w = Window.orderBy("city", "_scope", "_topic")
    return lines.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def publish_topics(tables: Tables) -> DataFrame:
    """Writes the topics as a table and as CSV in a folder per city."""
    topics = publish(tables, "topics_by_scope", TopicRun(tables).topics())
    write_csv(topics, "topics_by_scope", ("city",))
    return topics


# --------------------------------------------------------------------------- jobs

def topic_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, tokenized forum titles of five or more words."""
    return TopicRun(Tables(spark, base_dir)).corpus()


def topic_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 500 most frequent qualifying terms of every scope with 20 or more documents."""
    return TopicRun(Tables(spark, base_dir)).vocabulary()


def topic_scope_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and vocabulary size per scope, and whether a model is fitted."""
    return TopicRun(Tables(spark, base_dir)).scope_sizes()


def topics_by_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heaviest words of every topic of every fitted scope."""
    return publish_topics(Tables(spark, base_dir))


def topic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topics as numbered report lines, also written as one text file."""
    lines = materialize(report_lines_from(TopicRun(Tables(spark, base_dir)).topics()), "topic-report")
    write_text_report(lines, "topic_report")
    return lines
