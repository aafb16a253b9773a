"""Typed columns from the catalogue's free text, and how often pages fill each field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import ustrip

NUMBER = r"[0-9]+(?:\.[0-9]+)?"
SPACE = r"[\s\p{Z}]*"


def _digit_sum(text: Column, weights: list[int]) -> Column:
    """Weighted sum of the leading digits of ``text``."""
    terms = [F.substring(text, i + 1, 1).try_cast("int") * w for i, w in enumerate(weights)]
    return sum(terms[1:], terms[0])


def isbn13(isbn: Column) -> Column:
    """The ISBN as 13 digits when its check digit is right (an ISBN-10 in its 978 form), else NULL."""
    plain = F.upper(F.regexp_replace(isbn, r"[-\s\p{Z}]", ""))
    right13 = plain.rlike(r"^[0-9]{13}\z") & (_digit_sum(plain, [1, 3] * 6 + [1]) % 10 == 0)
    last = F.when(plain.endswith("X"), 10).otherwise(F.substring(plain, 10, 1).try_cast("int"))
    right10 = plain.rlike(r"^[0-9]{9}[0-9X]\z") & ((_digit_sum(plain, list(range(10, 1, -1))) + last) % 11 == 0)
    stem = F.concat(F.lit("978"), F.substring(plain, 1, 9))
    check = (10 - _digit_sum(stem, [1, 3] * 6) % 10) % 10
    return F.when(right13, plain).when(right10, F.concat(stem, check.cast("string")))


def typed_catalogue(books: DataFrame) -> DataFrame:
    """Scores, years, page counts, prices, ISBNs and authors as values; NULL where the text gives none.

    Thousands separators in page counts and prices are skipped.  A currency is
    the three letters before the amount, or CNY where the yen/yuan sign
    stands before it or 元 after it.
    """
    plain = lambda c: F.regexp_replace(c, r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")
    price = plain("price")
    before = F.regexp_extract(price, rf"(?s)^([^0-9]*){NUMBER}", 1)
    letters = F.regexp_extract(before, rf"(?<!\p{{IsLatin}})([A-Za-z]{{3}}){SPACE}\z", 1)
    yuan = before.rlike(rf"[¥￥]{SPACE}\z") | price.rlike(rf"^[^0-9]*{NUMBER}{SPACE}元")
    score = ustrip(F.col("rating_score"))
    return books.select(
        "book_id",
        F.when(score.rlike(rf"^{NUMBER}\z"), score.try_cast("double")).alias("score"),
        F.regexp_extract("publish_date", r"(?<![0-9])([0-9]{4})(?![0-9])", 1).try_cast("int").alias("publish_year"),
        F.regexp_extract(plain("pages"), r"([0-9]+)", 1).try_cast("int").alias("page_count"),
        F.regexp_extract(price, f"({NUMBER})", 1).try_cast("decimal(12,2)").alias("price_amount"),
        F.when(letters != "", F.upper(letters)).when(yuan, F.lit("CNY")).alias("currency"),
        isbn13(F.col("isbn")).alias("isbn13"),
        F.when(F.col("author").isin("", "未知"), F.array().cast("array<string>"))
        .otherwise(F.split("author", " / ", -1))
        .alias("authors"),
    )


NOT_FIELDS = {"seq", "book_id", "url", "crawl_time", "error_info", "record_kind"}
DEFAULTS = {"title": "未知标题", "author": "未知", "publisher": "未知", "rating_people": 0}


def field_fill_daily(records: DataFrame) -> DataFrame:
    """Per day and record field, on how many extracted pages the field was found.

    ``records`` are ``extract_books`` rows.  A field is found when it is
    neither missing, empty nor its default.
    """

    def found(name: str) -> Column:
        value, kind = F.col(name), records.schema[name].dataType.typeName()
        given = value.isNotNull()
        if kind == "array":
            given &= F.size(value) > 0
        elif kind == "string":
            given &= value != ""
        return given & (value != DEFAULTS[name]) if name in DEFAULTS else given

    fields = [c for c in records.columns if c not in NOT_FIELDS]
    counts = F.array(*[F.struct(F.lit(c).alias("field"), F.count_if(found(c)).alias("found")) for c in fields])
    day = F.to_date(F.substring("crawl_time", 1, 10)).alias("day")
    daily = records.groupBy(day).agg(F.count(F.lit(1)).alias("pages"), counts.alias("counts"))
    return daily.select("day", "pages", F.inline("counts")).select(
        "day", "field", "pages", "found", (F.col("found") / F.col("pages")).alias("share")
    )
