"""What items really cost: per unit with the best promotion, and per litre or kilogram."""

from __future__ import annotations

import re
import unicodedata
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import text as T
from shelfspark.plans import profiles as P
from shelfspark.session import ship_code

# Promotions as the sites word them, with two numbers each: buy N and get M more, the second unit for X
# tenths (or two-digit hundredths) of the price, any N units for P.
BUY_AND_GET = r"買(\p{Nd}+)送(\p{Nd}+)"
SECOND_FOR = r"第二件((\p{Nd}{1,2}))折"
ANY_FOR = r"任選(\p{Nd}+)件\$(\p{Nd}++(?:,\p{Nd}{3}(?!\p{Nd}))*+)"

# A size such as 1,000ml, 330ml*6 or 1.5l(4入), in folded text.
NUMBER = r"\d++(?:,\d{3}(?!\d))*+(?:\.\d++)?+"
SIZE = re.compile(rf"(?<!\d)({NUMBER})(ml|l|公升|g|kg)(?![a-z])((?:\*{NUMBER}|\({NUMBER}入\))*)")
MEASURES = {"ml": ("l", 1000), "l": ("l", 1), "公升": ("l", 1), "g": ("kg", 1000), "kg": ("kg", 1)}
# Sizes with longer numbers are no sizes; shorter ones stay exact in doubles.
MOST_DIGITS = 12


def folded(text: Column) -> Column:
    """The text in Unicode NFKC without white space."""
    ship_code()

    @F.pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: "".join(unicodedata.normalize("NFKC", value).split()), na_action="ignore").astype(object)

    return fold(text)


def _offers(pattern: str, offer) -> Column:
    """``offer(n, m)`` of every match of ``pattern`` in ``terms`` whose two numbers are above 0."""
    def number(match: Column, group: int) -> Column:
        digits = F.replace(F.regexp_extract(match, pattern, group), F.lit(","), F.lit(""))
        return T.ascii_digits(digits).try_cast("bigint").cast("double")

    numbers = F.transform(F.regexp_extract_all("terms", F.lit(pattern), F.lit(0)),
                          lambda match: F.struct(number(match, 1).alias("n"), number(match, 2).alias("m")))
    return F.transform(F.filter(numbers, lambda x: (x.n > 0) & (x.m > 0)), lambda x: offer(x.n, x.m))


def effective_prices(cards: DataFrame) -> DataFrame:
    """The least price of one unit of each promoted item: url, item_pos, title, price, offer_price, n_units.

    ``cards`` are promotion cards (url, item_pos, title, promo, price_text); those without a
    price are left out. ``n_units`` is how many units must be taken for ``offer_price``.
    Promotions do not combine. Each price is one division of whole numbers, so equal
    offers compare as equal, and then the one with the fewest units counts.
    """
    amount, units = T.price_amount_and_units("price_text")
    priced = cards.select("url", "item_pos", "title", amount.cast("double").alias("amount"), units.alias("units"),
                          folded(F.coalesce("promo", F.lit(""))).alias("terms")).filter("amount is not null and units is not null")

    def offer(total: Column, count: Column, taken: Column) -> Column:
        return F.struct((total / count).alias("price"), taken.cast("bigint").alias("n_units"))

    total, count = F.col("amount"), F.col("units").cast("double")
    parts = F.when(F.length(F.regexp_extract("terms", SECOND_FOR, 1)) == 2, 100.0).otherwise(10.0)
    offers = F.concat(
        F.array(offer(total, count, F.col("units"))),
        _offers(BUY_AND_GET, lambda n, m: offer(total * n, count * (n + m), n + m)),
        _offers(ANY_FOR, lambda n, p: offer(p, n, n)),
        _offers(SECOND_FOR, lambda x, _: offer(total * (parts + x), count * 2 * parts, F.lit(2))))
    best = priced.withColumn("price", total / count).withColumn("best", F.array_min(offers))
    return best.select("url", "item_pos", "title", "price", F.col("best.price").alias("offer_price"), F.col("best.n_units").alias("n_units"))


def size_of(name: str) -> tuple[str, str, float, float, float] | None:
    """(item, measure, size, numerator, denominator) of an item name; None without a size above 0 or an item.

    The size is in litres or kilograms, packs counted, and equals numerator / denominator.
    """
    text = "".join(unicodedata.normalize("NFKC", name).lower().split())
    found = SIZE.search(text)
    if not found:
        return None
    numbers = [found[1], *re.findall(NUMBER, found[3])]
    if any(len(number) > MOST_DIGITS for number in numbers):
        return None
    measure, parts = MEASURES[found[2]]
    size = Fraction(1, parts)
    for number in numbers:
        size *= Fraction(number.replace(",", ""))
    item = (text[:found.start()] + text[found.end():]).replace("(", "").replace(")", "")
    return (item, measure, float(size), float(size.numerator), float(size.denominator)) if item and size else None


def _sized(name: Column) -> Column:
    ship_code()
    fields = ["item", "measure", "size", "numerator", "denominator"]

    @F.pandas_udf("item string, measure string, size double, numerator double, denominator double")
    def sized(names: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([size_of(value) or (None,) * 5 for value in names], columns=fields)

    return sized(name)


def best_pack_sizes(cards: DataFrame) -> DataFrame:
    """The pack size and retailer that cost least per litre or kilogram, for items sold in two or more sizes.

    ``cards`` are retailer cards (source, name, price_text). Columns: item, measure (``l`` or
    ``kg``), n_sizes, best_size, unit_price, source. Among equal unit prices the smaller size
    counts, then the alphabetically first retailer.
    """
    amount, units = T.price_amount_and_units("price_text")
    name = F.when(F.col("source") == "shop_mall", F.replace("name", F.lit(P.SHOP_TITLE_TAG), F.lit(""))).otherwise(F.col("name"))
    priced = cards.select("source", name.alias("name"), amount.cast("double").alias("amount"), units.cast("double").alias("units"))
    # Names repeat across pages, so each is read once per retailer, with its least price as a fraction.
    cheapest = priced.filter("name is not null and amount is not null and units is not null").groupBy("source", "name").agg(
        F.min(F.struct((F.col("amount") / F.col("units")).alias("price"), "amount", "units")).alias("least"))
    sized = cheapest.select("source", "least", _sized(F.col("name")).alias("pack")).filter("pack.item is not null")
    unit_price = F.col("least.amount") * F.col("pack.denominator") / (F.col("least.units") * F.col("pack.numerator"))
    sizes = sized.select("source", "pack.item", "pack.measure", "pack.size", unit_price.alias("unit_price")).groupBy(
        "item", "measure", "size").agg(F.min(F.struct("unit_price", "source")).alias("best"))
    items = sizes.groupBy("item", "measure").agg(
        F.count("*").cast("int").alias("n_sizes"),
        F.min(F.struct(F.col("best.unit_price").alias("unit_price"), "size", F.col("best.source").alias("source"))).alias("best"))
    return items.filter("n_sizes >= 2").select(
        "item", "measure", "n_sizes", F.col("best.size").alias("best_size"), F.col("best.unit_price").alias("unit_price"), "best.source")
