"""Tag clouds: global, per upload, per book, keyword and recommended tags.

A tag use is one non-NULL element of ``labels`` (or ``keywords``). Every cloud
first aggregates uses by (tag, book) with map-side partial aggregation, so a hot
book or a hot tag is combined before any shuffle, and exact distinct book counts
cost one extra, already-reduced aggregation instead of a raw distinct.

Global top-k is ``orderBy().limit()`` (a distributed TakeOrderedAndProject);
per-key top-k is ``row_number() <= k``, which Spark plans with a map-side
``WindowGroupLimit``. Scaling windows run only above the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions.scale import minmax_scale
from bookpulse.operators.catalog import sample_books
from bookpulse.operators.comments import POSITIVE

TAG_PARTS = 16


def tag_uses(comments: DataFrame, column: str = "labels") -> DataFrame:
    """One row per non-NULL array element: (book_id, sentiment, name)."""
    return comments.select("book_id", "sentiment", F.explode(column).alias("name")).where(
        F.col("name").isNotNull()
    )


def tag_book_counts(comments: DataFrame) -> DataFrame:
    """Per (name, book_id): uses n and positive uses p."""
    return tag_uses(comments).groupBy("name", "book_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("sentiment") == POSITIVE).alias("p"),
    )


def _top_k_scaled(per_tag: DataFrame, key: F.Column, weight: F.Column, k: int,
                  extra: list[str]) -> DataFrame:
    """Global top-k by integer ``key`` desc then name, ranked and scaled to 1..100."""
    top = per_tag.withColumn("_key", key).orderBy(F.col("_key").desc(), "name").limit(k)
    order = Window.partitionBy().orderBy(F.col("_key").desc(), "name")
    top = top.withColumn("weight", weight)
    return top.select(
        F.row_number().over(order).alias("rank"),
        "name",
        minmax_scale(F.col("weight"), 1, 100, 50).alias("value"),
        "weight",
        *extra,
    )


def tag_totals(counts: DataFrame) -> DataFrame:
    """Per tag of ``tag_book_counts``: total_count, positive_count and exact distinct book_count."""
    return counts.groupBy("name").agg(
        F.sum("n").alias("total_count"),
        F.sum("p").alias("positive_count"),
        F.count("book_id").alias("book_count"),
    )


def global_cloud_of(counts: DataFrame, k: int = 200) -> DataFrame:
    """The global cloud from the rows of ``tag_book_counts``."""
    per_tag = tag_totals(counts)
    n, p, b = F.col("total_count"), F.col("positive_count"), F.col("book_count")
    return _top_k_scaled(
        per_tag, 4 * n + 3 * p + 3 * b, F.lit(0.4) * n + F.lit(0.3) * p + F.lit(0.3) * b, k,
        ["total_count", "positive_count", "book_count"],
    )


def global_tag_cloud(comments: DataFrame, k: int = 200) -> DataFrame:
    """Top-k labels by 0.4n + 0.3p + 0.3b (ranked on 4n+3p+3b), scaled to 1..100."""
    return global_cloud_of(tag_book_counts(comments), k)


def global_tag_cloud_simple(comments: DataFrame, k: int = 200) -> DataFrame:
    """Top-k labels by 0.6n + 0.4p (no book term), scaled to 1..100."""
    per_tag = tag_uses(comments).groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment") == POSITIVE).alias("p")
    )
    n, p = F.col("n"), F.col("p")
    return _top_k_scaled(per_tag, 6 * n + 4 * p, F.lit(0.6) * n + F.lit(0.4) * p, k, [])


def global_tag_cloud_approx(comments: DataFrame, k: int = 200, rsd: float = 0.02) -> DataFrame:
    """The global cloud with a HyperLogLog++ estimate of distinct books per tag.

    One shuffle on the tag instead of two; n and p stay exact. ``rsd=0.02`` keeps
    a 5% error at 2.5 standard deviations.
    """
    per_tag = tag_uses(comments).groupBy("name").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("sentiment") == POSITIVE).alias("positive_count"),
        F.approx_count_distinct("book_id", rsd).alias("book_count"),
    )
    n, p, b = F.col("total_count"), F.col("positive_count"), F.col("book_count")
    return _top_k_scaled(
        per_tag, 4 * n + 3 * p + 3 * b, F.lit(0.4) * n + F.lit(0.3) * p + F.lit(0.3) * b, k,
        ["total_count", "positive_count", "book_count"],
    )


def completed_upload_books(uploads: DataFrame) -> DataFrame:
    """(file_id, book_id) for completed uploads with non-empty book_ids, distinct ids."""
    return (
        uploads.where((F.col("status") == "completed") & (F.size("book_ids") > 0))
        .select("file_id", F.explode("book_ids").alias("book_id"))
        .where(F.col("book_id").isNotNull())
        .distinct()
    )


def upload_tag_cloud(comments: DataFrame, uploads: DataFrame, k: int = 100) -> DataFrame:
    """Per completed upload: labels over all comments of its books, top k, unscaled.

    weight = 0.4n + 0.3(p/n) + 0.3(b/|B|), ranked on the weight rounded to 9 places.
    """
    return upload_cloud_of(tag_book_counts(comments), uploads, k)


def upload_cloud_of(counts: DataFrame, uploads: DataFrame, k: int = 100) -> DataFrame:
    """The clouds of completed uploads from the rows of ``tag_book_counts``.

    A book's tags are dealt to ``TAG_PARTS`` parts by name and each upload meets all of
    them, so a book that very many uploads name is joined in several tasks. The size of the stored uploads says little
    about that many rows, so the join must not be turned into a broadcast, which the driver would have to hold.
    """
    ub = completed_upload_books(uploads)
    sizes = ub.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_books"))
    per_book = counts.withColumn("part", F.pmod(F.xxhash64("name"), F.lit(TAG_PARTS)).cast("int"))
    per_tag = (
        ub.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TAG_PARTS - 1))))
        .hint("merge").join(per_book, ["book_id", "part"])
        .groupBy("file_id", "name")
        .agg(F.sum("n").alias("total_count"), F.sum("p").alias("positive_count"),
             F.count(F.lit(1)).alias("book_count"))
        .join(sizes, "file_id")
    )
    n, p, b = F.col("total_count"), F.col("positive_count"), F.col("book_count")
    weight = F.lit(0.4) * n + F.lit(0.3) * (p / n) + F.lit(0.3) * (b / F.col("n_books"))
    w = Window.partitionBy("file_id").orderBy(F.col("_key").desc(), "name")
    return (
        per_tag.withColumn("value", weight)
        .withColumn("_key", F.round("value", 9))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("file_id", "rank", "name", "value", "total_count", "positive_count", "book_count")
    )


def _per_book_top(counts: DataFrame, k: int) -> DataFrame:
    counts = counts.select("book_id", "name", F.col("n").alias("count"))
    w = Window.partitionBy("book_id").orderBy(F.col("count").desc(), "name")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def book_tag_cloud(comments: DataFrame, k: int = 50) -> DataFrame:
    """Per book: its k most used labels, value = raw count as a double."""
    return book_cloud_of(tag_book_counts(comments), k)


def book_cloud_of(counts: DataFrame, k: int = 50) -> DataFrame:
    """The clouds of all books from the rows of ``tag_book_counts``."""
    return _per_book_top(counts, k).select(
        "book_id", "rank", "name", F.col("count").cast("double").alias("value")
    )


def book_tag_cloud_scaled(comments: DataFrame, k: int = 50) -> DataFrame:
    """Per book: its k most used labels with counts scaled to 12..60 (36 when flat)."""
    top = _per_book_top(tag_book_counts(comments), k)
    return top.select(
        "book_id", "rank", "name",
        minmax_scale(F.col("count"), 12, 60, 36, by=("book_id",)).alias("value"),
        "count",
    )


def keyword_cloud(comments: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent keywords (not labels), scaled to 12..60 (36 when flat)."""
    return keyword_cloud_of(keyword_counts(comments), k)


def keyword_counts(comments: DataFrame) -> DataFrame:
    """Uses of every keyword."""
    return tag_uses(comments, "keywords").groupBy("name").agg(F.count(F.lit(1)).alias("count"))


def keyword_cloud_of(counts: DataFrame, k: int = 100) -> DataFrame:
    """The keyword cloud from the rows of ``keyword_counts``."""
    top = counts.orderBy(F.col("count").desc(), "name").limit(k)
    order = Window.partitionBy().orderBy(F.col("count").desc(), "name")
    return top.select(
        F.row_number().over(order).alias("rank"), "name",
        minmax_scale(F.col("count"), 12, 60, 36).alias("value"), "count",
    )


def recommended_tags(books: DataFrame, comments: DataFrame, n_books: int = 5, k: int = 10,
                     seed: str = "42") -> DataFrame:
    """The k most used labels among a repeatable sample of n_books books.

    The sample holds at most ``n_books`` ids, so broadcasting it is bounded.
    """
    ids = sample_books(books, n_books, seed).select("book_id")
    picked = comments.join(F.broadcast(ids), "book_id", "left_semi")
    counts = tag_uses(picked).groupBy("name").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), "name").limit(k)
    order = Window.partitionBy().orderBy(F.col("count").desc(), "name")
    return top.select(F.row_number().over(order).alias("rank"), "name", "count")


def related_tags(comments: DataFrame, k: int = 10) -> DataFrame:
    """Per tag, the k tags that most often accompany it in the same comments.

    Similarity is the number of comments with both tags by the number with either. Copies
    of a comment (equal ``seq``) count once. Pairs are formed within one comment's labels
    and counted before the shuffle.
    """
    tags = comments.select("seq", F.array_distinct(F.array_compact("labels")).alias("tags")).dropDuplicates(["seq"])
    first = tags.select("tags", F.explode("tags").alias("tag"))
    uses = first.groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    pairs = (first.select("tag", F.explode("tags").alias("companion")).where("tag < companion")
             .groupBy("tag", "companion").agg(F.count(F.lit(1)).alias("together")))
    scored = (pairs.join(uses, "tag")
              .join(uses.select(F.col("tag").alias("companion"), F.col("uses").alias("other_uses")), "companion")
              .withColumn("similarity", F.col("together") / (F.col("uses") + F.col("other_uses") - F.col("together"))))
    both = F.array(F.struct("tag", "companion"), F.struct(F.col("companion").alias("tag"), F.col("tag").alias("companion")))
    w = Window.partitionBy("tag").orderBy(F.col("similarity").desc(), "companion")
    return (scored.select(F.inline(both), "together", "similarity")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("tag", "rank", "companion", "together", "similarity"))


def tag_trends(comments: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per month of upload and tag: uses, share of the month's uses, positive share, and the share a month before.

    ``previous_share`` is 0 if only the tag was unused in the month before, and null if that
    month has no uses. Uses are counted per upload before they meet the upload's month.
    """
    per_file = comments.select("file_id", "sentiment", F.explode("labels").alias("tag")).where("tag is not null").groupBy(
        "file_id", "tag").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment") == POSITIVE).alias("p"))
    months = uploads.select("file_id", F.trunc(F.to_date("upload_time"), "month").alias("start"))
    monthly = per_file.join(months, "file_id").groupBy("start", "tag").agg(F.sum("n").alias("count"), F.sum("p").alias("p"))
    totals = monthly.groupBy("start").agg(F.sum("count").alias("total"))
    shares = monthly.join(totals, "start").withColumn("share", F.col("count") / F.col("total"))
    after = F.add_months("start", 1).alias("start")
    earlier = shares.select(after, "tag", F.col("share").alias("before"))
    active = totals.select(after, F.lit(0.0).alias("none"))
    return shares.join(earlier, ["start", "tag"], "left").join(active, "start", "left").select(
        F.date_format("start", "yyyy-MM").alias("month"), "tag", "count", "share",
        (F.col("p") / F.col("count")).alias("positive_share"), F.coalesce("before", "none").alias("previous_share"))


_USES = "(SELECT book_id, sentiment, unnest(labels) AS name FROM comments_tags)"

GLOBAL_TAG_CLOUD_SQL = f"""
WITH t AS (SELECT name, count(*) AS n, count(*) FILTER (WHERE sentiment = '正面') AS p,
                  count(DISTINCT book_id) AS b
           FROM {_USES} WHERE name IS NOT NULL GROUP BY name),
     top AS (SELECT *, 0.4::DOUBLE * n + 0.3::DOUBLE * p + 0.3::DOUBLE * b AS weight,
                    row_number() OVER (ORDER BY 4 * n + 3 * p + 3 * b DESC, name) AS rank
             FROM t QUALIFY rank <= 200)
SELECT CAST(rank AS INTEGER) AS rank, name,
       CASE WHEN max(weight) OVER () = min(weight) OVER () THEN 50.0
            ELSE 1 + (weight - min(weight) OVER ()) / (max(weight) OVER () - min(weight) OVER ()) * 99 END AS value,
       weight, CAST(n AS BIGINT) AS total_count, CAST(p AS BIGINT) AS positive_count,
       CAST(b AS BIGINT) AS book_count
FROM top
"""

GLOBAL_TAG_CLOUD_SIMPLE_SQL = f"""
WITH t AS (SELECT name, count(*) AS n, count(*) FILTER (WHERE sentiment = '正面') AS p
           FROM {_USES} WHERE name IS NOT NULL GROUP BY name),
     top AS (SELECT *, 0.6::DOUBLE * n + 0.4::DOUBLE * p AS weight,
                    row_number() OVER (ORDER BY 6 * n + 4 * p DESC, name) AS rank
             FROM t QUALIFY rank <= 200)
SELECT CAST(rank AS INTEGER) AS rank, name,
       CASE WHEN max(weight) OVER () = min(weight) OVER () THEN 50.0
            ELSE 1 + (weight - min(weight) OVER ()) / (max(weight) OVER () - min(weight) OVER ()) * 99 END AS value,
       weight
FROM top
"""

UPLOAD_TAG_CLOUD_SQL = f"""
WITH ub AS (SELECT DISTINCT file_id, unnest(book_ids) AS book_id FROM uploads
            WHERE status = 'completed' AND len(book_ids) > 0),
     ub2 AS (SELECT * FROM ub WHERE book_id IS NOT NULL),
     sz AS (SELECT file_id, count(*) AS nb FROM ub2 GROUP BY file_id),
     u AS (SELECT * FROM {_USES} WHERE name IS NOT NULL),
     t AS (SELECT ub2.file_id, u.name, count(*) AS n, count(*) FILTER (WHERE u.sentiment = '正面') AS p,
                  count(DISTINCT u.book_id) AS b
           FROM ub2 JOIN u ON u.book_id = ub2.book_id GROUP BY ub2.file_id, u.name),
     w AS (SELECT t.*, 0.4::DOUBLE * n + 0.3::DOUBLE * (p::DOUBLE / n) + 0.3::DOUBLE * (b::DOUBLE / sz.nb) AS value
           FROM t JOIN sz USING (file_id))
SELECT file_id, CAST(rank AS INTEGER) AS rank, name, value, CAST(n AS BIGINT) AS total_count,
       CAST(p AS BIGINT) AS positive_count, CAST(b AS BIGINT) AS book_count
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY round(value, 9) DESC, name) AS rank FROM w)
WHERE rank <= 100
"""

BOOK_TAG_CLOUD_SQL = f"""
SELECT book_id, CAST(rank AS INTEGER) AS rank, name, CAST(n AS DOUBLE) AS value FROM
  (SELECT book_id, name, count(*) AS n,
          row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, name) AS rank
   FROM {_USES} WHERE name IS NOT NULL GROUP BY book_id, name)
WHERE rank <= 50
"""

BOOK_TAG_CLOUD_SCALED_SQL = f"""
WITH top AS (SELECT * FROM
  (SELECT book_id, name, count(*) AS n,
          row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, name) AS rank
   FROM {_USES} WHERE name IS NOT NULL GROUP BY book_id, name) WHERE rank <= 50)
SELECT book_id, CAST(rank AS INTEGER) AS rank, name,
       CASE WHEN max(n) OVER (PARTITION BY book_id) = min(n) OVER (PARTITION BY book_id) THEN 36.0
            ELSE 12 + (n - min(n) OVER (PARTITION BY book_id))::DOUBLE
                 / (max(n) OVER (PARTITION BY book_id) - min(n) OVER (PARTITION BY book_id)) * 48 END AS value,
       CAST(n AS BIGINT) AS count
FROM top
"""

KEYWORD_CLOUD_SQL = """
WITH t AS (SELECT name, count(*) AS n FROM (SELECT unnest(keywords) AS name FROM comments_tags)
           WHERE name IS NOT NULL GROUP BY name),
     top AS (SELECT *, row_number() OVER (ORDER BY n DESC, name) AS rank FROM t QUALIFY rank <= 100)
SELECT CAST(rank AS INTEGER) AS rank, name,
       CASE WHEN max(n) OVER () = min(n) OVER () THEN 36.0
            ELSE 12 + (n - min(n) OVER ())::DOUBLE / (max(n) OVER () - min(n) OVER ()) * 48 END AS value,
       CAST(n AS BIGINT) AS count
FROM top
"""

RECOMMENDED_TAGS_SQL = f"""
WITH b AS (SELECT book_id FROM
             (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq) AS rn FROM books_info)
           WHERE rn = 1 AND book_id IS NOT NULL ORDER BY md5('42:' || book_id), book_id LIMIT 5),
     t AS (SELECT name, count(*) AS n FROM {_USES} u WHERE name IS NOT NULL
           AND book_id IN (SELECT book_id FROM b) GROUP BY name)
SELECT CAST(rank AS INTEGER) AS rank, name, CAST(n AS BIGINT) AS count
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, name) AS rank FROM t) WHERE rank <= 10
"""

RELATED_TAGS_SQL = """
WITH c AS (SELECT DISTINCT seq, name FROM (SELECT seq, unnest(labels) AS name FROM comments_tags) WHERE name IS NOT NULL),
     u AS (SELECT name, count(*) AS n FROM c GROUP BY name),
     t AS (SELECT a.name AS tag, b.name AS companion, count(*) AS together
           FROM c a JOIN c b ON a.seq = b.seq AND a.name <> b.name GROUP BY a.name, b.name),
     s AS (SELECT t.*, together::DOUBLE / (x.n + y.n - together) AS similarity
           FROM t JOIN u x ON x.name = tag JOIN u y ON y.name = companion)
SELECT tag, CAST(rank AS INTEGER) AS rank, companion, together, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, companion) AS rank FROM s)
WHERE rank <= 10
"""

TAG_TRENDS_SQL = """
WITH u AS (SELECT date_trunc('month', upload_time) AS m, sentiment, name
           FROM (SELECT file_id, sentiment, unnest(labels) AS name FROM comments_tags) JOIN uploads USING (file_id)
           WHERE name IS NOT NULL),
     t AS (SELECT m, name, count(*) AS n, count(*) FILTER (WHERE sentiment = '正面') AS p FROM u GROUP BY m, name),
     s AS (SELECT *, n::DOUBLE / sum(n) OVER (PARTITION BY m) AS share FROM t)
SELECT strftime(s.m, '%Y-%m') AS month, s.name AS tag, CAST(s.n AS BIGINT) AS count, s.share,
       s.p::DOUBLE / s.n AS positive_share,
       CASE WHEN s.m - INTERVAL 1 MONTH IN (SELECT m FROM t) THEN coalesce(b.share, 0) END AS previous_share
FROM s LEFT JOIN s b ON b.m = s.m - INTERVAL 1 MONTH AND b.name = s.name
"""
