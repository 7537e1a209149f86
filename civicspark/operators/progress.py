"""How far bills got: versions of one bill united by the number of their congress, however it is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.operators.bills import classify_versions

# Stages of bill versions that mark a step, by step in the order in which a bill takes them.
STEPS = {"introduced": ["ih", "is"], "reported": ["rh", "rs"], "passed": ["eh", "es"], "enrolled": ["enr"]}

# English number words up to nineteen, then tens, each as cardinal and ordinal.
SMALL = """one first two second three third four fourth five fifth six sixth seven seventh eight eighth nine ninth ten tenth
eleven eleventh twelve twelfth thirteen thirteenth fourteen fourteenth fifteen fifteenth sixteen sixteenth seventeen seventeenth
eighteen eighteenth nineteen nineteenth""".split()
TENS = """twenty twentieth thirty thirtieth forty fortieth fifty fiftieth sixty sixtieth seventy seventieth eighty eightieth
ninety ninetieth""".split()
HUNDRED = ["hundred", "hundredth"]
VALUES = {word: i // 2 + 1 for i, word in enumerate(SMALL)} | {word: (i // 2 + 2) * 10 for i, word in enumerate(TENS)}
# A run of number words, such as ``one hundred and eighteenth`` or ``ninety-ninth``.
SPELLED_OUT = rf"(?:\b(?:{'|'.join([*VALUES, *HUNDRED])})\b(?:\s+and\b)?[\s-]*)+"


def _last_number(text: Column) -> Column:
    """The last number of a lower-case text, in digits or else in words, or null."""
    values = F.create_map(*[F.lit(x) for pair in VALUES.items() for x in pair])
    words = F.split(F.try_element_at(F.regexp_extract_all(text, F.lit(SPELLED_OUT), F.lit(0)), F.lit(-1)), "[^a-z]+")
    spelled = F.aggregate(
        words, F.lit(0), lambda n, word: F.when(word.isin(HUNDRED), F.greatest(n, F.lit(1)) * 100).otherwise(n + F.coalesce(F.try_element_at(values, word), F.lit(0)))
    )
    digits = F.try_element_at(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)), F.lit(-1))
    return F.coalesce(digits.try_cast("int"), F.nullif(spelled, F.lit(0)))


def congress_number(text: Column) -> Column:
    """The number of the congress that a text names in digits (``118th CONGRESS``) or English words, or null.

    It stands before the word congress, so that a session named after it doesn't count; a number alone will do.
    """
    text = F.lower(text)
    return F.coalesce(_last_number(F.substring_index(text, "congress", 1)), _last_number(text))


def bill_progress(facts: DataFrame) -> DataFrame:
    """Per congress and bill: its versions, the furthest step that any of them marks, and the first date of each step.

    Steps may be missing in between, and a step counts for ``furthest`` even if its versions have no date.
    """
    versions = classify_versions(facts, keep_facts=True).where("reason is null")
    numbered = versions.select(
        F.get(F.array_compact(F.transform("f.congress", congress_number)), F.lit(0)).alias("congress"),
        F.regexp_replace(F.get("f.legis_num", F.lit(0)), r"(?U)\s", "").alias("bill"),
        "action_date",
        F.col("f.stage").alias("stage"),
    )
    of_step = {step: F.col("stage").isin(stages) for step, stages in STEPS.items()}
    reached = F.max(F.coalesce(*[F.when(here, i) for i, here in enumerate(of_step.values())]))
    return numbered.groupBy("congress", "bill").agg(
        F.count(F.lit(1)).alias("versions"),
        F.get(F.array(*[F.lit(step) for step in STEPS]), reached).alias("furthest"),
        *[F.min(F.when(here, F.col("action_date"))).alias(step) for step, here in of_step.items()],
    )
