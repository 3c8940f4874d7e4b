"""Rule-based sentiment in context, after Hutto and Gilbert (ICWSM 2014), as column expressions.

A text is read word by word. At each word the longest known phrase is taken: a sentiment word from the
lexicon, an idiom with a valence of its own, or a modifier. The last three words before a sentiment word
may modify it, the nearest first:

* a degree phrase strengthens or weakens it, less with distance;
* a factor multiplies it: negation flips it, and phrases like "never so" or "without doubt" are the
  exceptions to negation.

A sentiment or degree word in capitals counts more if other words aren't. What comes before the first
"but" counts half, what comes after it counts one and a half. Exclamation and question marks push the
sum away from zero, and ``s / sqrt(s^2 + 15)`` brings it into -1..1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.functions import columns as C
from civiclens.operators.lookup import phrase_lookup

# Constants of the published method.
CAPS_STRESS = 0.733
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_CAP = 0.96
NORMALIZE_ALPHA = 15.0
DISTANCE_SCALE = (1.0, 0.95, 0.9)

WORD = r"[\p{L}\p{M}\p{N}]+(?:'[\p{L}\p{M}\p{N}]+)*"
_STATE = ("struct<free: int, before: array<struct<end: int, kind: string, value: double, caps: boolean>>, "
          "total: double, hits: int>")


def words_of(text: Column) -> Column:
    """The words as written; apostrophes inside a word belong to it, hyphens and quotes don't."""
    return F.regexp_extract_all(F.replace(F.coalesce(text, F.lit("")), F.lit("’"), F.lit("'")), F.lit(WORD), 0)


def _is_caps(word: Column) -> Column:
    return (word == F.upper(word)) & (word != F.lower(word))


def _modified(valence: Column, at: Column, before: Column) -> Column:
    """A valence after the modifiers that end at most three words before position ``at``."""
    def apply(value: Column, m: Column) -> Column:
        scale = F.get(F.array(*map(F.lit, DISTANCE_SCALE)), at - m["end"])
        degree = value + F.signum(value) * scale * (m["value"] + F.when(m["caps"], CAPS_STRESS).otherwise(0.0))
        return (F.when(scale.isNull(), value).when(m["kind"] == "degree", degree)
                .otherwise(value * m["value"]))

    return F.aggregate(before, valence, apply)


def _read(state: Column, found: Column, but_at: Column) -> Column:
    """The fold's next state after the phrase ``found``; one inside an earlier phrase changes nothing."""
    at, kind, caps = found["at"], found["kind"], found["caps"]
    end = at + found["words"]
    modifier = F.struct(end.alias("end"), kind.alias("kind"), found["value"].alias("value"), caps.alias("caps"))
    stressed = found["value"] + F.when(caps, F.signum(found["value"]) * CAPS_STRESS).otherwise(0.0)
    valence = F.when(kind == "idiom", found["value"]).otherwise(_modified(stressed, at, state["before"]))
    weight = F.when(at < but_at, BEFORE_BUT).when(at > but_at, AFTER_BUT).otherwise(1.0)
    modifies = kind.isin("degree", "factor")
    # three words hold three modifiers at most
    before = F.when(modifies, F.slice(F.concat(F.array(modifier), state["before"]), 1, 3)).otherwise(state["before"])
    return F.when(at < state["free"], state).otherwise(F.struct(
        end.alias("free"), before.alias("before"),
        (state["total"] + F.when(modifies, 0.0).otherwise(valence * weight)).alias("total"),
        (state["hits"] + F.when(modifies, 0).otherwise(1)).alias("hits")).cast(_STATE))


def punctuation_boost(text: Column, total: Column) -> Column:
    t = F.coalesce(text, F.lit(""))
    bangs = F.length(t) - F.length(F.regexp_replace(t, "!", ""))
    quest = F.length(t) - F.length(F.regexp_replace(t, r"\?", ""))
    ep = F.least(bangs, F.lit(EXCLAMATION_MAX)) * F.lit(EXCLAMATION_STEP)
    qm = (F.when(quest <= 1, F.lit(0.0)).when(quest <= 3, quest * F.lit(QUESTION_STEP))
          .otherwise(F.lit(QUESTION_CAP)))
    return total + F.signum(total) * (ep + qm)


def normalized(total: Column) -> Column:
    return C.round_half_even(total / F.sqrt(total * total + F.lit(NORMALIZE_ALPHA)), 4)


def known_phrases(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """(``scope``, ``phrase``, ``value``): lexicon words and modifiers; a word in both is a sentiment word."""
    words = lexicon.select(F.lower("token").alias("phrase"), F.lit("word").alias("kind"),
                           F.col("valence").alias("value"))
    others = modifiers.select(F.lower("phrase").alias("phrase"), "kind", "value").join(
        words.select("phrase"), "phrase", "left_anti")
    return words.unionByName(others).select(
        F.lit("").alias("scope"), words_of(F.col("phrase")).alias("phrase"), F.struct("kind", "value").alias("value"))


def add_contextual_sentiment(df: DataFrame, text: str, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Adds ``hits``, ``sentiment_compound`` and ``sentiment_label`` of the column ``text``.

    ``hits`` counts sentiment words and idioms. Null texts and texts without any are neutral, 0.
    """
    find = phrase_lookup(known_phrases(lexicon, modifiers))
    words, low = F.col("_words"), F.col("_low")

    def described(_: Column, at: Column) -> Column:
        longest = F.get(find(F.lit(""), low, at), F.lit(0))
        return F.struct(at.alias("at"), longest["words"].alias("words"), longest["value"]["kind"].alias("kind"),
                        longest["value"]["value"].alias("value"))

    caps = lambda p: F.col("_mixed") & F.forall(F.slice(words, p["at"] + 1, p["words"]), _is_caps)
    start = F.struct(F.lit(0).alias("free"), F.array().alias("before"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("hits")).cast(_STATE)
    read = (df.withColumn("_words", words_of(F.col(text)))
            .withColumns({"_low": F.transform(words, F.lower),
                          "_mixed": F.exists(words, _is_caps) & F.exists(words, lambda w: ~_is_caps(w))})
            .withColumns({"_found": F.filter(F.transform(low, described), lambda p: p["kind"].isNotNull()),
                          "_but": F.nullif(F.array_position(low, F.lit("but")), F.lit(0)) - 1})
            .withColumn("_found", F.transform("_found", lambda p: p.withField("caps", caps(p))))
            .withColumn("_read", F.aggregate("_found", start, lambda s, p: _read(s, p, F.col("_but")))))
    return (read.withColumn("hits", F.col("_read.hits"))
            .withColumn("sentiment_compound", normalized(punctuation_boost(F.col(text), F.col("_read.total"))))
            .withColumn("sentiment_label", C.sentiment_label("sentiment_compound"))
            .drop("_words", "_low", "_mixed", "_found", "_but", "_read"))
