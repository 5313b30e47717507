"""Business constants: test accounts, encoding rules, keyword lists, classes and score weights."""

from __future__ import annotations

# Internal test accounts that are removed from every analytic result.
TEST_ACCOUNTS = (4503, 4502, 933, 837)

# Region rules over lower-cased place tags: (code, substrings), tried in this order; the first hit wins.
# Null, empty, 'nan' or 'unknown' gives 0; no hit gives 6.
REGION_RULES = (
    (7, ("pattaya", "phuket", "hua hin", "chiang mai", "khao yai", "koh samui", "krabi", "rayong", "sriracha")),
    (1, ("siam", "chidlom", "ploenchit", "ratchaprasong", "rajdamri", "pathum wan", "lumpini", "lang suan")),
    (2, ("thonglor", "ekkamai", "phrom phong", "asok", "nana", "sukhumvit", "phra khanong", "on nut", "bang na",
         "udom suk", "bearing")),
    (3, ("silom", "sathon", "surasak", "chong nonsi", "sala daeng", "sam yan", "bang rak")),
    (4, ("charoen krung", "charoen nakorn", "iconsiam", "thonburi", "river", "riverside", "khlong san")),
    (5, ("ari", "phaya thai", "victory monument", "ratchathewi", "chatuchak", "saphan khwai", "inthamara",
         "lat phrao", "ladprao")),
    (8, ("ratchada", "rama 9", "din daeng", "huai khwang", "bang kapi", "ramkhamhaeng")),
    (9, ("nonthaburi", "samut prakan", "bang sue", "muangthong", "ram intra", "sai mai", "rangsit", "min buri",
         "ratchaphruek", "pinklao", "banthat thong", "rama 3", "rama 4", "rama 2")),
)
REGION_UNKNOWN = 0
REGION_OTHER = 6
REGION_BLANK_VALUES = ("", "nan", "unknown")

# Region code -> display name.
REGION_NAMES = {
    0: "Unknown", 1: "CBD", 2: "Sukhumvit", 3: "Silom/Sathon", 4: "Riverside", 5: "North/Ari", 6: "Other",
    7: "Provincial", 8: "Ratchada/Rama9", 9: "Outer Bangkok",
}

# Cuisine rules over lower-cased "primary secondary" cuisine text, in match order; no hit gives 0.
CUISINE_RULES = (
    (1, ("thai",)),
    (2, ("japanese", "sushi", "omakase")),
    (3, ("italian",)),
    (4, ("chinese",)),
    (5, ("buffet",)),
    (6, ("seafood",)),
    (7, ("steak", "grill")),
)
CUISINE_OTHER = 0

# Cuisine code -> display name.
CUISINE_NAMES = {0: "Other", 1: "Thai", 2: "Japanese", 3: "Italian", 4: "Chinese", 5: "Buffet", 6: "Seafood",
                 7: "Steak/Grill"}

# Review intent flags and their plain-substring keywords.
INTENT_KEYWORDS = (
    ("intent_birthday", ("birthday", "bday")),
    ("intent_anniversary", ("anniversary", "anniv", "romantic", "date")),
    ("intent_queue", ("queue", "wait", "line", "packed", "busy")),
    ("intent_live_music", ("music", "band", "live", "singer")),
    ("intent_view", ("view", "rooftop", "sunset", "scenery")),
)

# Segment classes in class-index order.
SEGMENTS = ("Declining", "Stable", "Rising", "Hidden Gem")
ACTIONABLE_SEGMENTS = ("Rising", "Hidden Gem")
# Dashboard display order of the segments.
SEGMENT_DISPLAY_ORDER = ("Rising", "Hidden Gem", "Stable", "Declining")

# Columns that only a few restaurants have; the stage-four merge drops them.
SPARSE_COLUMNS = ("tiktok_views", "tiktok_likes", "tiktok_shares", "facebook_likes", "wongnai_rating",
                  "wongnai_reviews")

# Features of the segment classifier (the review intent flags are appended when reviews exist).
CLASSIFIER_FEATURES = (
    "days_in_advance", "weighted_rating_score", "kol_views", "kol_likes", "kol_comments", "unique_kols_used",
    "web_views", "kol_engagement_rate", "gmaps_rating", "gmaps_reviews", "region_encoded", "cuisine_encoded",
)
CATEGORICAL_FEATURES = ("region_encoded", "cuisine_encoded")
INTENT_FLAGS = ("has_reviews",) + tuple(name for name, _ in INTENT_KEYWORDS)

# Numeric features considered by the correlation pruning pass, in order.
CORRELATION_FEATURES = (
    "days_in_advance", "weighted_rating_score", "kol_views", "kol_likes", "kol_comments", "unique_kols_used",
    "web_views", "kol_engagement_rate", "gmaps_rating", "gmaps_reviews",
)

# Heavy-tailed columns capped before model fitting.
WINSOR_COLUMNS = ("total_revenue", "web_views", "total_bookings")

# Score weights.
MOMENTUM_VIEW_WEIGHT = 0.4
MOMENTUM_ENGAGEMENT_WEIGHT = 0.6
INTERNAL_REVENUE_WEIGHT = 0.7
INTERNAL_BOOKING_WEIGHT = 0.3
MAP_RATING_WEIGHT = 0.6
SENTIMENT_RATING_WEIGHT = 0.4
PRIORITY_MOMENTUM_WEIGHT = 0.7
PRIORITY_STABILITY_WEIGHT = 0.3
ML_RISING_WEIGHT = 0.6
ML_HIDDEN_GEM_WEIGHT = 0.4

# Missing-value tokens of a raw text export.
MISSING_TOKENS = ("", "N/A", "NA", "n/a", "nan", "NaN", "null", "NULL", "None", "#N/A")
