"""Forum jobs: merging dumps, enrichment, harvest by search terms and thread depth.

The merge keeps, per city, the first copy of every record id in file order (path,
then position) and every record without an id. The enrichment then tags each merged
record with UTC calendar parts, a keyword category, lexicon sentiment, gazetteer
places and an engagement weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.config import CITIES, TOMBSTONES
from civiclens.functions import columns as C
from civiclens.operators import text as X
from civiclens.operators.relational import bounded_broadcast, keep_extreme, top_k
from civiclens.operators.sentiment import add_contextual_sentiment
from civiclens.session import discard, materialize, use_utc
from civiclens.sources.sinks import publish, write_json_lines
from civiclens.sources.tables import Tables

TEXT_FIELDS = ("id", "subreddit", "title", "selftext", "body", "author", "permalink",
               "link_id", "parent_id")
MERGED_COLUMNS = ("source_file", "file_pos", "city", "id", "subreddit", "title", "selftext",
                  "body", "score", "num_comments", "created_utc", "author", "permalink",
                  "link_id", "parent_id")
RECORD_KEY = ("source_file", "file_pos")
ENRICHED_COLUMNS = ("source_file", "file_pos", "post_id", "city", "subreddit", "record_type",
                    "year", "month", "day", "hour", "day_of_week", "crime_category",
                    "sentiment_compound", "sentiment_label", "locations_mentioned",
                    "engagement_weight", "score", "num_comments", "title")


# --------------------------------------------------------------------------- merge

def normalize_records(records: DataFrame) -> DataFrame:
    """Absent (null) text fields become empty, absent counts ``0``; time stays null."""
    return records.select(
        "source_file", "file_pos", F.col("dump_city").alias("city"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_FIELDS],
        F.coalesce("score", F.lit("0")).alias("score"),
        F.coalesce("num_comments", F.lit("0")).alias("num_comments"),
        "created_utc",
    )


def community_filter(records: DataFrame, communities: DataFrame) -> DataFrame:
    """Adds ``allowed``: subreddit empty or an allowed community of the same city."""
    allowed = bounded_broadcast(
        communities.where(F.col("allowed"))
        .select("city", F.lower("subreddit").alias("_sub")).distinct()
        .withColumn("_ok", F.lit(True)))
    joined = records.withColumn("_sub", F.lower("subreddit")).join(allowed, ["city", "_sub"], "left")
    return joined.withColumn("allowed", (F.col("_sub") == "") | F.coalesce("_ok", F.lit(False))) \
        .drop("_sub", "_ok")


def merge_records(records: DataFrame, communities: DataFrame) -> DataFrame:
    """Merged record table: filtered by community, first copy per (city, id)."""
    norm = community_filter(normalize_records(records), communities).where("allowed").drop("allowed")
    with_id = norm.where(F.col("id") != "")
    # empty ids bypass the dedup, so they never pile up under one shuffle key
    no_id = norm.where(F.col("id") == "")
    first = keep_extreme(with_id, ["city", "id"], list(RECORD_KEY), latest=False)
    return first.select(*MERGED_COLUMNS).unionByName(no_id.select(*MERGED_COLUMNS))


def merged_from(tables: Tables) -> DataFrame:
    return tables.derived("merge_post_dumps", lambda: merge_records(
        tables.forum_records, tables.forum_communities))


def ingest_audit_from(records: DataFrame, communities: DataFrame) -> DataFrame:
    norm = community_filter(normalize_records(records), communities)
    per_file = norm.groupBy("source_file").agg(
        F.first("city").alias("city"),
        F.count(F.lit(1)).alias("raw"),
        F.count_if(~F.col("allowed")).alias("wrong_city"))
    merged = merge_records(records, communities)
    added = merged.groupBy("source_file").agg(F.count(F.lit(1)).alias("added"))
    return (per_file.join(added, "source_file", "left")
            .fillna(0, ["added"])
            .select("source_file", "city", "raw", "added",
                    (F.col("raw") - F.col("added") - F.col("wrong_city")).alias("duplicate"),
                    "wrong_city"))


def record_type_counts_from(merged: DataFrame) -> DataFrame:
    return merged.groupBy("city").agg(
        F.count_if(F.col("title") != "").alias("posts"),
        F.count_if((F.col("title") == "") & (F.col("body") != "")).alias("comments"),
        F.count_if((F.col("title") == "") & (F.col("body") == "")).alias("neither"))


def top_authors_from(merged: DataFrame, k: int = 20) -> DataFrame:
    counts = (merged.where((F.col("author") != "") & (F.col("author") != "[deleted]"))
              .groupBy("city", "author")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_if(F.col("title") != "").alias("posts")))
    top = top_k(counts, ["city"], [F.desc("records"), F.asc("author")], k)
    return top.select("city", "rank", "author", "records", "posts",
                      (F.col("records") - F.col("posts")).alias("comments"))


# --------------------------------------------------------------------------- enrich

def base_enrichment(merged: DataFrame, rules: DataFrame) -> DataFrame:
    """Columns of the enrichment that need no lexicon or gazetteer."""
    epoch = C.epoch_seconds("created_utc")
    df = (merged
          .withColumn("full_text", C.compose_text("title", "body", "selftext"))
          .where(F.length("full_text") > 10)
          .withColumn("_epoch", epoch))
    parts = C.utc_parts("_epoch")
    rule_list = X.load_rules(rules)
    df = df.select(
        *RECORD_KEY, F.col("id").alias("post_id"), "city", "subreddit",
        C.record_type("title", "body").alias("record_type"),
        *[e.alias(n) for n, e in parts.items()],
        "full_text", "title", "author", "_epoch",
        C.engagement_weight("score", "num_comments").alias("engagement_weight"),
        C.whole_number_raw("score").alias("score"),
        C.whole_number_raw("num_comments").alias("num_comments"),
    )
    return df.withColumn("crime_category", X.classify_keywords(F.col("full_text"), rule_list))


def enrich(merged: DataFrame, rules: DataFrame, lexicon: DataFrame,
           gazetteer: DataFrame) -> DataFrame:
    """Every enrichment column plus ``full_text``, ``author``, ``hits`` and ``places``."""
    df = base_enrichment(merged, rules)
    df = X.add_sentiment(df, "full_text", lexicon)
    return X.add_places(df, "full_text", gazetteer)


def enriched_from(tables: Tables) -> DataFrame:
    use_utc(tables.spark)
    return tables.derived("enriched_posts", lambda: enrich(
        merged_from(tables), tables.keyword_rules, tables.sentiment_lexicon, tables.place_gazetteer))


def geocode_from(enriched: DataFrame, gazetteer: DataFrame) -> DataFrame:
    points = bounded_broadcast(gazetteer.select("city", F.col("name").alias("place"),
                                                "latitude", "longitude").distinct())
    # the outer form, as Spark would find the places a second time to leave out empty lists before it
    exploded = enriched.select(*RECORD_KEY, "city", F.explode_outer("places").alias("place"),
                               "crime_category", "sentiment_compound", "engagement_weight")
    return exploded.join(points, ["city", "place"]).select(
        *RECORD_KEY, "city", "place", "latitude", "longitude", "crime_category",
        "sentiment_compound", "engagement_weight")


# --------------------------------------------------------------------------- reports

def discussion_monthly_from(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("city").isin(*CITIES) & F.col("year").isNotNull()
                           & F.col("month").isNotNull())
            .groupBy("city", "year", "month", "crime_category")
            .agg(F.sum("engagement_weight").alias("reddit_mention_count"),
                 F.avg("sentiment_compound").alias("avg_sentiment"),
                 F.count_if(F.col("post_id") != "").alias("raw_post_count")))


def post_sentiment_means_from(enriched: DataFrame) -> DataFrame:
    rolled = (enriched.rollup("city", "crime_category")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.avg("sentiment_compound").alias("_m"),
                   F.grouping("city").alias("_gc")))
    return rolled.where(F.col("_gc") == 0).select(
        "city", "crime_category", "records", C.round_half_even("_m", 4).alias("mean_sentiment"))


def post_category_counts_from(enriched: DataFrame) -> DataFrame:
    counts = enriched.groupBy("city", "crime_category").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("record_type") == "post").alias("posts"),
        F.count_if(F.col("record_type") == "comment").alias("comments"))
    totals = enriched.groupBy("city").agg(F.count(F.lit(1)).alias("_t"))
    return counts.join(totals, "city").select(
        "city", "crime_category", "records", "posts", "comments",
        C.share("records", "_t").alias("share"))


def sentiment_label_counts_from(enriched: DataFrame) -> DataFrame:
    totals = enriched.groupBy("city").agg(F.count(F.lit(1)).alias("_t"))
    grid = totals.select("city", "_t", F.explode(F.array(
        F.lit("positive"), F.lit("negative"), F.lit("neutral"))).alias("sentiment_label"))
    counts = enriched.groupBy("city", "sentiment_label").agg(F.count(F.lit(1)).alias("records"))
    return (grid.join(counts, ["city", "sentiment_label"], "left").fillna(0, ["records"])
            .select("city", "sentiment_label", "records", C.share("records", "_t").alias("share")))


def place_mention_counts_from(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("city", "place").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("engagement_weight").alias("weighted"),
        C.round_half_even(F.avg("sentiment_compound"), 4).alias("mean_sentiment"),
        F.count_if(F.col("crime_category") != "Other").alias("crime_records"))


def _valid_author() -> F.Column:
    return F.when((F.col("author") != "") & (F.col("author") != "[deleted]"), F.col("author"))


def subreddit_monthly_activity_from(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("city", F.lower("subreddit").alias("subreddit"), "year", "month")
            .agg(F.count_if(F.col("record_type") == "post").alias("posts"),
                 F.count_if(F.col("record_type") == "comment").alias("comments"),
                 F.count_distinct(_valid_author()).alias("authors"),
                 F.sum("engagement_weight").alias("weighted")))


def approx_distinct_posters_from(enriched: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch per group: a few kilobytes of state however many authors."""
    return (enriched.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                           & _valid_author().isNotNull())
            .groupBy("city", "year", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("author"), lg_k))
                 .cast("bigint").alias("authors_approx")))


def approx_engagement_quantiles_from(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("engagement_weight", [0.5, 0.9, 0.99], accuracy)
    return (enriched.groupBy("city", "crime_category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("city", "crime_category", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def keyword_rule_hits_from(enriched: DataFrame, rules: DataFrame) -> DataFrame:
    rule_list = X.load_rules(rules)
    tagged = enriched.select(
        "city",
        X.matching_rules(F.col("full_text"), rule_list)["priority"].alias("_m"),
        X.matching_rules(F.col("full_text"), rule_list, whole_word=True)["priority"].alias("_w"))
    matched = tagged.select("city", F.explode("_m").alias("priority")).groupBy(
        "city", "priority").agg(F.count(F.lit(1)).alias("matched"))
    whole = tagged.select("city", F.explode("_w").alias("priority")).groupBy(
        "city", "priority").agg(F.count(F.lit(1)).alias("whole_word"))
    claimed = (tagged.where(F.size("_m") > 0).select("city", F.array_min("_m").alias("priority"))
               .groupBy("city", "priority").agg(F.count(F.lit(1)).alias("claimed")))
    grid = rules.select("priority", "keyword", "category",
                        F.explode(F.array(*[F.lit(c) for c in CITIES])).alias("city"))
    out = (grid.join(matched, ["city", "priority"], "left")
           .join(whole, ["city", "priority"], "left")
           .join(claimed, ["city", "priority"], "left")
           .fillna(0, ["matched", "whole_word", "claimed"]))
    return out.select("city", "priority", "keyword", "category", "matched", "whole_word", "claimed")


# --------------------------------------------------------------------------- threads

def first_copies(records: DataFrame, where: F.Column) -> DataFrame:
    """First copy in file order of every record id satisfying ``where``."""
    return keep_extreme(records.where(where), ["id"], list(RECORD_KEY), latest=False)


def thread_depth(records: DataFrame) -> DataFrame:
    """Depth of every comment: 0 under the post, parent's depth + 1 under a comment of
    the same post, null for a missing, foreign or looping parent.

    Each round joins every open comment with the one it points at and takes over that one's
    pointer, so the distance covered doubles: a thread of a million levels takes 20 rounds.
    """
    comments = first_copies(
        records, (F.coalesce("link_id", F.lit("")) != "") & (F.coalesce("id", F.lit("")) != ""))
    edges = comments.select(
        F.col("id").alias("comment_id"),
        F.regexp_replace("link_id", r"^t3_", "").alias("post_id"),
        F.coalesce("parent_id", F.lit("")).alias("parent_id"))
    under_post = F.col("parent_id") == F.concat(F.lit("t3_"), F.col("post_id"))
    under_comment = ~under_post & F.col("parent_id").startswith("t1_")
    nodes = materialize(edges.select(
        "*", F.when(under_comment, F.expr("substring(parent_id, 4)")).alias("up"),
        F.when(under_comment, 1).otherwise(0).alias("depth"),
        (under_post | under_comment).alias("reaches_post")), "threads")
    total, reach = nodes.count(), 1
    while reach <= 2 * total and not nodes.where("up is not null").isEmpty():
        above = nodes.select(F.col("post_id").alias("_post"), F.col("comment_id").alias("_id"),
                             F.col("up").alias("_up"), F.col("depth").alias("_depth"),
                             F.col("reaches_post").alias("_reaches"))
        open_now = F.col("up").isNotNull()
        moved = materialize(
            nodes.join(above, (F.col("post_id") == F.col("_post")) & (F.col("up") == F.col("_id")), "left")
            .select("comment_id", "post_id", "parent_id", F.col("_up").alias("up"),
                    F.when(open_now, F.col("depth") + F.coalesce("_depth", F.lit(0)))
                    .otherwise(F.col("depth")).alias("depth"),
                    F.when(open_now, F.coalesce("_reaches", F.lit(False)))
                    .otherwise(F.col("reaches_post")).alias("reaches_post")), "threads")
        discard(nodes)
        nodes, reach = moved, 2 * reach
    # what still points at a comment is in a loop
    known = F.col("reaches_post") & F.col("up").isNull()
    return nodes.select("comment_id", "post_id", "parent_id",
                        F.when(known, F.col("depth")).cast("int").alias("depth"))


def _bad_text(c: str) -> F.Column:
    v = F.coalesce(F.col(c), F.lit(""))
    return (v == "") | v.isin(*TOMBSTONES)


def _author(c: str = "author") -> F.Column:
    v = F.coalesce(F.col(c), F.lit(""))
    return F.when(v == "", "[deleted]").otherwise(v)


def harvest_posts(records: DataFrame, communities: DataFrame, terms: DataFrame,
                  per_term: int = 50) -> DataFrame:
    """Posts of the searched communities found by the search terms: the ``per_term``
    best-scored hits per community and term, each post claimed by its first term."""
    posts = first_copies(records, (F.coalesce("title", F.lit("")) != "")
                         & (F.coalesce("id", F.lit("")) != ""))
    searched = bounded_broadcast(communities.where(F.col("searched")).select(
        F.lower("subreddit").alias("_sub"), F.col("city").alias("_city"),
        F.col("subreddit").alias("_community")))
    term_rows = sorted((int(r.term_order), r.term)
                       for r in terms.select("term_order", "term").collect())
    low_title = F.lower(F.coalesce("title", F.lit("")))
    low_self = F.lower(F.coalesce("selftext", F.lit("")))
    hit_orders = F.array_compact(F.array(*[
        F.when((F.instr(low_title, F.lit(t)) > 0) | (F.instr(low_self, F.lit(t)) > 0), F.lit(o))
        for o, t in term_rows])) if term_rows else F.array().cast("array<int>")
    score = F.coalesce(C.whole_number_raw("score"), F.lit(0))
    hits = (posts.withColumn("_sub", F.lower(F.coalesce("subreddit", F.lit(""))))
            .join(searched, "_sub")
            .withColumn("_score", score)
            .select("*", F.explode(hit_orders).alias("term_order")))
    best = top_k(hits, ["_community", "term_order"], [F.desc("_score"), F.asc("id")], per_term,
                 rank_col="_rank")
    claimed = keep_extreme(best.drop("_rank"), ["_city", "id"], ["term_order", "_community"],
                           latest=False)
    term_names = F.create_map(*[F.lit(x) for o, t in term_rows for x in (o, t)]) \
        if term_rows else F.create_map().cast("map<int,string>")
    epoch = C.epoch_seconds("created_utc")
    return (claimed.where(~_bad_text("selftext"))
            .select(F.col("id").alias("post_id"), F.col("_city").alias("city"),
                    F.col("subreddit"),
                    F.try_element_at(term_names, F.col("term_order")).alias("keyword_matched"),
                    "title", "selftext", F.col("_score").alias("score"),
                    F.coalesce(C.whole_number_raw("num_comments"), F.lit(0)).alias("num_comments"),
                    F.timestamp_seconds(epoch).alias("created_at"),
                    _author().alias("author")))


def harvest_comments(records: DataFrame, posts: DataFrame, depths: DataFrame) -> DataFrame:
    comments = first_copies(records, (F.coalesce("link_id", F.lit("")) != "")
                            & (F.coalesce("id", F.lit("")) != ""))
    shallow = depths.where(F.col("depth").isin(0, 1)).select("comment_id", "depth")
    epoch = C.epoch_seconds("created_utc")
    return (comments.where(~_bad_text("body"))
            .withColumn("post_id", F.regexp_replace("link_id", r"^t3_", ""))
            .join(posts.select("post_id", F.col("city").alias("_pcity"),
                               F.col("subreddit").alias("_psub")), "post_id")
            .join(shallow, F.col("id") == F.col("comment_id"))
            .select("comment_id", "post_id", F.col("_pcity").alias("city"),
                    F.col("_psub").alias("subreddit"), "parent_id", F.col("depth").cast("int"),
                    "body", C.whole_number_raw("score").alias("score"),
                    F.timestamp_seconds(epoch).alias("created_at"), _author().alias("author")))


# --------------------------------------------------------------------------- tables written

def publish_merged(tables: Tables) -> DataFrame:
    """Writes the merged records as a table and as JSON Lines in a folder per city."""
    merged = publish(tables, "merge_post_dumps", merged_from(tables))
    write_json_lines(merged, "merge_post_dumps", ("city",))
    return merged


def publish_enriched(tables: Tables) -> DataFrame:
    """Writes the enriched records without their full text."""
    return publish(tables, "enrich_posts", enriched_from(tables).select(*ENRICHED_COLUMNS))


def harvested_from(tables: Tables) -> DataFrame:
    return tables.derived("harvest_keyword_posts", lambda: harvest_posts(
        tables.forum_records, tables.forum_communities, tables.search_terms))


def publish_harvested_posts(tables: Tables) -> DataFrame:
    posts = publish(tables, "harvest_keyword_posts", harvested_from(tables))
    write_json_lines(posts, "harvest_keyword_posts")
    return posts


def publish_harvested_comments(tables: Tables) -> DataFrame:
    comments = publish(tables, "harvest_thread_comments", harvest_comments(
        tables.forum_records, harvested_from(tables), thread_depth(tables.forum_records)))
    write_json_lines(comments, "harvest_thread_comments")
    return comments


# --------------------------------------------------------------------------- jobs

def merge_post_dumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge each city's dump records, first copies only, and write them."""
    return publish_merged(Tables(spark, base_dir))


def ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ingest_audit_from(t.forum_records, t.forum_communities)


def record_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return record_type_counts_from(merged_from(Tables(spark, base_dir)))


def top_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_authors_from(merged_from(Tables(spark, base_dir)))


def enrich_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag merged records with time, category, places, sentiment and weight, and write them."""
    return publish_enriched(Tables(spark, base_dir))


def score_post_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    use_utc(spark)
    base = base_enrichment(merged_from(t), t.keyword_rules)
    scored = X.add_sentiment(base, "full_text", t.sentiment_lexicon)
    return scored.select(*RECORD_KEY, "hits", "sentiment_compound", "sentiment_label")


def extract_post_places(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    use_utc(spark)
    base = base_enrichment(merged_from(t), t.keyword_rules)
    placed = X.add_places(base, "full_text", t.place_gazetteer)
    return placed.select(*RECORD_KEY, "places", "locations_mentioned")


def geocode_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return geocode_from(enriched_from(t), t.place_gazetteer)


def discussion_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return discussion_monthly_from(enriched_from(Tables(spark, base_dir)))


def post_sentiment_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_sentiment_means_from(enriched_from(Tables(spark, base_dir)))


def post_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_category_counts_from(enriched_from(Tables(spark, base_dir)))


def sentiment_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sentiment_label_counts_from(enriched_from(Tables(spark, base_dir)))


def place_mention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_mention_counts_from(geocode_mentions(spark, base_dir))


def subreddit_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return subreddit_monthly_activity_from(enriched_from(Tables(spark, base_dir)))


def approx_distinct_posters(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_posters_from(enriched_from(Tables(spark, base_dir)))


def approx_engagement_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_engagement_quantiles_from(enriched_from(Tables(spark, base_dir)))


def keyword_rule_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return keyword_rule_hits_from(enriched_from(t), t.keyword_rules)


def comment_thread_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    return thread_depth(Tables(spark, base_dir).forum_records)


def harvest_keyword_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts found by the search terms, also written as JSON Lines."""
    return publish_harvested_posts(Tables(spark, base_dir))


def harvest_thread_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upper two levels of comments below harvested posts, also written as JSON Lines."""
    return publish_harvested_comments(Tables(spark, base_dir))


def contextual_post_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment in context of every merged forum record."""
    t = Tables(spark, base_dir)
    texts = merged_from(t).select(*RECORD_KEY, "city",
                                  C.compose_text("title", "body", "selftext").alias("full_text"))
    return add_contextual_sentiment(texts, "full_text", t.sentiment_lexicon, t.sentiment_modifiers).drop("full_text")


def contextual_reply_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment in context of every short reply."""
    t = Tables(spark, base_dir)
    return add_contextual_sentiment(t.forum_replies, "text", t.sentiment_lexicon, t.sentiment_modifiers).drop("text")


# Reference SQL (DuckDB, tables registered as views under their names) for the merged
# record counts: the same merge rules restated over the raw dump table.
MERGED_RECORDS_SQL = """
WITH norm AS (
  SELECT source_file, file_pos, dump_city AS city, coalesce(id, '') AS id,
         coalesce(subreddit, '') AS subreddit, coalesce(title, '') AS title,
         coalesce(body, '') AS body, coalesce(author, '') AS author
  FROM forum_records),
allowed AS (
  SELECT DISTINCT city, lower(subreddit) AS sub FROM forum_communities WHERE allowed),
kept AS (
  SELECT n.* FROM norm n LEFT JOIN allowed a ON n.city = a.city AND lower(n.subreddit) = a.sub
  WHERE n.subreddit = '' OR a.sub IS NOT NULL),
merged AS (
  SELECT * FROM kept WHERE id <> ''
  QUALIFY row_number() OVER (PARTITION BY city, id ORDER BY source_file, file_pos) = 1
  UNION ALL
  SELECT * FROM kept WHERE id = '')
"""

RECORD_TYPE_COUNTS_SQL = MERGED_RECORDS_SQL + """
SELECT city,
       count(*) FILTER (WHERE title <> '') AS posts,
       count(*) FILTER (WHERE title = '' AND body <> '') AS comments,
       count(*) FILTER (WHERE title = '' AND body = '') AS neither
FROM merged GROUP BY city
"""

TOP_AUTHORS_SQL = MERGED_RECORDS_SQL + """
SELECT city, CAST(rank AS INTEGER) AS rank, author, records, posts, records - posts AS comments
FROM (
  SELECT city, author, count(*) AS records, count(*) FILTER (WHERE title <> '') AS posts,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, author) AS rank
  FROM merged WHERE author <> '' AND author <> '[deleted]'
  GROUP BY city, author)
WHERE rank <= 20
"""
