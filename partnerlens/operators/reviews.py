"""Review jobs: lexicon polarity, per-restaurant sentiment, intent flags and review velocity.

Review texts are tokenised with native regex functions and scored within their own row: the lexicon (a
small, fixed-size dimension) is broadcast as one map column, and array functions over each review's tokens
apply the rules and sum the valences, so scoring needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens import config as C
from partnerlens.functions.parsing import parse_review_date

# Rule constants of the VADER method (Hutto and Gilbert, ICWSM 2014): booster increment, all-caps
# emphasis, exclamation emphasis per mark (at most four), negation damping, contrastive 'but' weights and the
# normalisation constant alpha.
BOOSTER_INCREMENT = 0.293
CAPS_INCREMENT = 0.733
EXCLAMATION_INCREMENT = 0.292
NEGATION_SCALAR = -0.74
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
ALPHA = 15.0

# Degree modifiers (boosters raise, dampeners lower the next sentiment word) and negation words.
BOOSTERS = ("absolutely", "amazingly", "completely", "deeply", "especially", "extremely", "fully", "greatly",
            "highly", "hugely", "incredibly", "really", "so", "super", "totally", "truly", "very")
DAMPENERS = ("barely", "hardly", "kinda", "less", "little", "marginally", "occasionally", "partly", "slightly",
             "somewhat")
NEGATIONS = ("not", "no", "never", "none", "nothing", "nowhere", "neither", "nor", "cannot", "isnt", "wasnt",
             "dont", "doesnt", "didnt", "wont", "cant", "couldnt", "shouldnt", "wouldnt", "aint", "arent", "werent",
             "havent", "hasnt", "hadnt", "mustnt", "without")

_LETTERS = r"\p{L}+"


def _with_lexicon(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Attach the lexicon as one map column (lower-cased token -> summed valence), broadcast to every row.

    The lexicon is a small dimension of fixed size; as a one-row map it is joined without a shuffle.
    """
    lex = lexicon.groupBy(F.lower("token").alias("k")).agg(F.sum("valence").alias("v")).agg(
        F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("__lex"))
    return texts.crossJoin(F.broadcast(lex))


def _tokens(text: F.Column) -> F.Column:
    """Every maximal run of letters of the text, in order."""
    return F.regexp_extract_all(text, F.lit(f"({_LETTERS})"), 1)


def lexicon_polarity(reviews: DataFrame, lexicon: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Polarity s / sqrt(s^2 + alpha) of each non-null review, s the summed valence of lexicon tokens.

    Case does not matter; a review without lexicon hits scores 0 and still counts. Each review is scored
    within its own row (array functions over its tokens), so the job has no shuffle.
    """
    texts = reviews.filter(F.col("text_snippet").isNotNull()).select("review_id", "restaurant_id", "text_snippet")
    j = _with_lexicon(texts, lexicon)
    vals = F.transform(_tokens(F.col("text_snippet")), lambda t: F.try_element_at(F.col("__lex"), F.lower(t)))
    s = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return j.select("review_id", "restaurant_id", (s / F.sqrt(s * s + F.lit(alpha))).alias("polarity"))


def score_reviews(reviews: DataFrame, lexicon: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Rule-based compound polarity in [-1, 1] of every non-null review text.

    Each lexicon word's valence is adjusted by the heuristics of the VADER method: an all-caps word in a
    mixed-case text is emphasised; a booster or dampener up to three words before shifts it; a negation up
    to three words before flips and damps it; words before a contrastive 'but' count half and words after
    it one and a half. Exclamation marks add emphasis to the total. The sum s is normalised to
    s / sqrt(s^2 + alpha). Each review is scored within its own row with array functions over its tokens,
    so the job has no shuffle, and a very long text costs only its own row.
    """
    texts = reviews.filter(F.col("text_snippet").isNotNull()).select(
        "review_id", "restaurant_id", "text_snippet",
        F.least(F.size(F.split("text_snippet", "!", -1)) - 1, F.lit(4)).alias("__bangs"),
        (F.col("text_snippet") != F.upper("text_snippet")).alias("__mixed"))
    # contractions stay whole here ("wasn't" negates), while a final 's is no part of its word
    words = F.regexp_extract_all(F.regexp_replace("text_snippet", r"(?i)['\u2019]s(?!\p{L})", ""),
                                 F.lit(r"(\p{L}+(?:['\u2019]\p{L}+)*)"), 1)
    j = _with_lexicon(texts, lexicon).withColumn("__raw", F.transform(words, lambda w: F.regexp_replace(w, r"['\u2019]", "")))
    j = j.withColumn("__low", F.transform("__raw", F.lower))
    # per token, once: its valence, the shift it gives later words and whether it negates them
    j = j.withColumns({
        "__val": F.transform("__low", lambda t: F.try_element_at(F.col("__lex"), t)),
        "__shift": F.transform("__low", lambda t: F.when(t.isin(*BOOSTERS), F.lit(BOOSTER_INCREMENT))
                               .when(t.isin(*DAMPENERS), F.lit(-BOOSTER_INCREMENT)).otherwise(F.lit(0.0))),
        "__neg": F.transform("__low", lambda t: F.coalesce(t.isin(*NEGATIONS), F.lit(False))),
        "__but": F.array_position("__low", F.lit("but")) - 1,
    })

    def adjusted(raw: F.Column, i: F.Column) -> F.Column:
        v = F.get(F.col("__val"), i)
        scaled = F.lit(0.0)
        negated = F.lit(False)
        for n, weight in ((1, 1.0), (2, 0.95), (3, 0.9)):
            scaled = scaled + F.coalesce(F.get(F.col("__shift"), i - n), F.lit(0.0)) * weight
            negated = negated | F.coalesce(F.get(F.col("__neg"), i - n), F.lit(False))
        caps = F.col("__mixed") & (raw == F.upper(raw)) & (F.length(raw) > 1)
        adj = v + F.when(caps, F.when(v > 0, CAPS_INCREMENT).otherwise(-CAPS_INCREMENT)).otherwise(0.0)
        adj = adj + F.when(v > 0, scaled).otherwise(-scaled)
        adj = F.when(negated, adj * F.lit(NEGATION_SCALAR)).otherwise(adj)
        but = F.col("__but")
        adj = F.when(but < 0, adj).when(i < but, adj * BUT_BEFORE).when(i > but, adj * BUT_AFTER).otherwise(adj)
        return F.when(v.isNotNull(), adj)

    adjs = F.transform("__raw", adjusted)
    s0 = F.aggregate(adjs, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    emph = F.col("__bangs") * F.lit(EXCLAMATION_INCREMENT)
    s = F.when(s0 > 0, s0 + emph).when(s0 < 0, s0 - emph).otherwise(s0)
    compound = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + F.lit(alpha))))
    return j.select("review_id", "restaurant_id", compound.alias("polarity"))


def sentiment_summary(scored: DataFrame) -> DataFrame:
    """Per restaurant mean and sample variance of polarity, review count and a 0-100 sentiment score."""
    agg = (scored.filter(F.col("restaurant_id").isNotNull())
           .groupBy("restaurant_id")
           .agg(F.avg("polarity").alias("raw_average_sentiment"),
                F.coalesce(F.var_samp("polarity"), F.lit(0.0)).alias("sentiment_variance"),
                F.count(F.lit(1)).alias("nlp_review_count")))
    return agg.withColumn("sentiment_score", (F.col("raw_average_sentiment") + 1.0) / 2.0 * 100.0)


def calibrate_lexicon(reviews: DataFrame, stars: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each lexicon word against the stars of the reviews that use it.

    ``star_gap`` is their mean less the mean of all starred reviews; ``conflicts`` marks a word whose valence points the
    other way. A review counts once for a word, however often it repeats it.
    """
    rated = reviews.where("text_snippet IS NOT NULL").join(stars.where("stars BETWEEN 1 AND 5"), "review_id")
    words = rated.select("stars", F.explode(F.array_distinct(_tokens(F.lower("text_snippet")))).alias("token"))
    used = words.join(lexicon.select("token"), "token").groupBy("token").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
    overall = F.broadcast(rated.agg(F.avg("stars").alias("overall")))
    gap = F.col("mean_stars") - F.col("overall")
    return lexicon.join(used, "token", "left").crossJoin(overall).select(
        "token", "valence", F.coalesce("reviews", F.lit(0)).alias("reviews"), "mean_stars", gap.alias("star_gap"),
        F.coalesce(F.signum("valence") * F.signum(gap) < 0, F.lit(False)).alias("conflicts"))


def review_intents(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per listed restaurant: has_reviews and five keyword intent flags (plain substrings, any case)."""
    text = F.lower("text_snippet")
    flags = {}
    for name, words in C.INTENT_KEYWORDS:
        hit = None
        for w in words:
            h = text.contains(w)
            hit = h if hit is None else hit | h
        flags[name] = F.max(F.coalesce(hit, F.lit(False)).cast("int")).alias(name)
    per = (reviews.filter(F.col("restaurant_id").isNotNull())
           .groupBy("restaurant_id").agg(F.lit(1).alias("has_reviews"), *flags.values()))
    j = listings.select("restaurant_id").join(per, "restaurant_id", "left")
    return j.select("restaurant_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
                                       for c in ["has_reviews"] + [n for n, _ in C.INTENT_KEYWORDS]])


def review_velocity(listings: DataFrame, reviews: DataFrame, days: int = 30, lag: int = 365,
                    prior: int = 5) -> DataFrame:
    """Reviews in the last ``days`` against the same window ``lag`` days earlier, with a smoothed ratio.

    T is the latest parsed review date of the whole table: a one-row aggregate broadcast to every row, and
    both windows are counted in one conditional aggregate.
    """
    dated = reviews.select("restaurant_id", parse_review_date("review_date").alias("__d")) \
        .filter(F.col("__d").isNotNull())
    latest = dated.agg(F.max("__d").alias("__T"))
    j = dated.filter(F.col("restaurant_id").isNotNull()).crossJoin(F.broadcast(latest))
    t = F.col("__T")
    recent = (F.col("__d") >= t - F.expr(f"INTERVAL {days} DAYS")) & (F.col("__d") <= t)
    yoy = (F.col("__d") >= t - F.expr(f"INTERVAL {lag + days} DAYS")) & (F.col("__d") <= t - F.expr(f"INTERVAL {lag} DAYS"))
    per = j.groupBy("restaurant_id").agg(F.count_if(recent).alias("reviews_l30d"),
                                         F.count_if(yoy).alias("reviews_yoy_30d"))
    out = listings.select("restaurant_id").join(per, "restaurant_id", "left").select(
        "restaurant_id", F.coalesce("reviews_l30d", F.lit(0)).cast("bigint").alias("reviews_l30d"),
        F.coalesce("reviews_yoy_30d", F.lit(0)).cast("bigint").alias("reviews_yoy_30d"))
    return out.withColumn("velocity_ratio", (F.col("reviews_l30d") + prior) / (F.col("reviews_yoy_30d") + prior))


# Reference SQL (DuckDB) for the stand-in per-restaurant sentiment summary.
SENTIMENT_SUMMARY_SQL = r"""
WITH r AS (SELECT review_id, restaurant_id, text_snippet FROM reviews
           WHERE text_snippet IS NOT NULL AND restaurant_id IS NOT NULL),
t AS (SELECT review_id, unnest(regexp_extract_all(lower(text_snippet), '\p{L}+')) AS token FROM r),
s AS (SELECT t.review_id, SUM(l.valence) AS s FROM t JOIN lexicon l ON t.token = lower(l.token) GROUP BY 1),
p AS (SELECT r.restaurant_id, COALESCE(s.s, 0.0) / sqrt(COALESCE(s.s, 0.0) * COALESCE(s.s, 0.0) + 15.0) AS pol
      FROM r LEFT JOIN s USING (review_id))
SELECT restaurant_id, AVG(pol) AS raw_average_sentiment, COALESCE(var_samp(pol), 0.0) AS sentiment_variance,
       COUNT(*) AS nlp_review_count, (AVG(pol) + 1) / 2 * 100 AS sentiment_score
FROM p GROUP BY restaurant_id
"""

# Reference SQL (DuckDB) for the review intent flags.
REVIEW_INTENTS_SQL = """
WITH per AS (
  SELECT restaurant_id, 1 AS has_reviews,
    MAX(CASE WHEN COALESCE(contains(lower(text_snippet), 'birthday') OR contains(lower(text_snippet), 'bday'), false) THEN 1 ELSE 0 END) AS intent_birthday,
    MAX(CASE WHEN COALESCE(contains(lower(text_snippet), 'anniversary') OR contains(lower(text_snippet), 'anniv') OR contains(lower(text_snippet), 'romantic') OR contains(lower(text_snippet), 'date'), false) THEN 1 ELSE 0 END) AS intent_anniversary,
    MAX(CASE WHEN COALESCE(contains(lower(text_snippet), 'queue') OR contains(lower(text_snippet), 'wait') OR contains(lower(text_snippet), 'line') OR contains(lower(text_snippet), 'packed') OR contains(lower(text_snippet), 'busy'), false) THEN 1 ELSE 0 END) AS intent_queue,
    MAX(CASE WHEN COALESCE(contains(lower(text_snippet), 'music') OR contains(lower(text_snippet), 'band') OR contains(lower(text_snippet), 'live') OR contains(lower(text_snippet), 'singer'), false) THEN 1 ELSE 0 END) AS intent_live_music,
    MAX(CASE WHEN COALESCE(contains(lower(text_snippet), 'view') OR contains(lower(text_snippet), 'rooftop') OR contains(lower(text_snippet), 'sunset') OR contains(lower(text_snippet), 'scenery'), false) THEN 1 ELSE 0 END) AS intent_view
  FROM reviews WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id)
SELECT l.restaurant_id, CAST(COALESCE(has_reviews, 0) AS INTEGER) AS has_reviews,
  CAST(COALESCE(intent_birthday, 0) AS INTEGER) AS intent_birthday,
  CAST(COALESCE(intent_anniversary, 0) AS INTEGER) AS intent_anniversary,
  CAST(COALESCE(intent_queue, 0) AS INTEGER) AS intent_queue,
  CAST(COALESCE(intent_live_music, 0) AS INTEGER) AS intent_live_music,
  CAST(COALESCE(intent_view, 0) AS INTEGER) AS intent_view
FROM listings l LEFT JOIN per USING (restaurant_id)
"""

# Reference SQL (DuckDB) for review velocity.
REVIEW_VELOCITY_SQL = """
WITH d AS (
  SELECT restaurant_id, CASE
    WHEN regexp_matches(trim(review_date), '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(trim(review_date), '%Y-%m-%d')
    WHEN regexp_matches(trim(review_date), '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') THEN try_strptime(trim(review_date), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_matches(trim(review_date), '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}$') THEN try_strptime(trim(review_date), '%Y-%m-%dT%H:%M:%S')
  END AS d FROM reviews),
ok AS (SELECT * FROM d WHERE d IS NOT NULL),
m AS (SELECT MAX(d) AS t FROM ok),
per AS (SELECT restaurant_id,
          COUNT(*) FILTER (WHERE d >= t - INTERVAL 30 DAY AND d <= t) AS l30,
          COUNT(*) FILTER (WHERE d >= t - INTERVAL 395 DAY AND d <= t - INTERVAL 365 DAY) AS yoy
        FROM ok, m WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id)
SELECT l.restaurant_id, CAST(COALESCE(l30, 0) AS BIGINT) AS reviews_l30d, CAST(COALESCE(yoy, 0) AS BIGINT) AS reviews_yoy_30d,
  (COALESCE(l30, 0) + 5.0) / (COALESCE(yoy, 0) + 5.0) AS velocity_ratio
FROM listings l LEFT JOIN per USING (restaurant_id)
"""
