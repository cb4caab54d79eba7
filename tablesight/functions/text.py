"""Column expressions that turn values into display text, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def display_number(c: Column) -> Column:
    """Thousands separators and exactly two decimals, rounded half-even from the
    exact binary value (``1234.5`` gives ``1,234.50``); NULL and NaN give NULL."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(None).cast("string")).otherwise(
        F.format_number(d, 2))


def display_number_or_na(c: Column) -> Column:
    return F.coalesce(display_number(c), F.lit("N/A"))


EXACT_SUM_TYPE = "decimal(38,12)"


def exact_mean_text(dec_sum: Column, dec_count: Column, count: Column, mean: Column) -> Column:
    """Display text of a mean (thousands separators, two decimals), rounded
    half-even from the exact decimal mean ``dec_sum / count``.

    ``dec_sum`` is the sum of the values as ``decimal(38,12)``, exact and so
    independent of summation order and partitioning. The mean is rounded to
    cents with integer arithmetic. When a value or the sum does not fit the
    decimal (``dec_count`` differs from ``count``), the double ``mean`` is used."""
    units = F.regexp_replace(dec_sum.cast("string"), r"\.", "").cast("decimal(38,0)")
    mag = F.abs(units)
    d = (count.cast("decimal(20,0)") * F.lit(10 ** 10).cast("decimal(20,0)")).cast("decimal(38,0)")
    r = F.pmod(mag, d)
    q = ((mag - r) / d).cast("decimal(38,0)")
    cents = (F.when(2 * r > d, q + 1).when(2 * r < d, q)
             .otherwise(q + F.pmod(q, F.lit(2).cast("decimal(38,0)"))))
    signed = F.when(units < 0, -cents).otherwise(cents)
    exact = F.format_number(signed.cast("decimal(38,0)") / 100, 2)
    usable = dec_sum.isNotNull() & (dec_count == count) & (count > 0)
    return F.when(usable, exact).otherwise(display_number_or_na(mean))


def plain_2dp(c: Column) -> Column:
    """Two decimals, no separators, ``nan`` for a missing value."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit("nan")).otherwise(
        F.regexp_replace(F.format_number(d, 2), ",", ""))


def _plain_from_scientific(s: Column) -> Column:
    """Rewrite Java's ``d.dddE±x`` form as a plain decimal with a fraction part."""
    neg = s.startswith("-")
    body = F.regexp_replace(s, "^-", "")
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    whole_len = exp + 1
    positive = F.when(
        n > whole_len,
        F.concat(digits.substr(F.lit(1), whole_len), F.lit("."),
                 digits.substr(whole_len + 1, n - whole_len)),
    ).otherwise(F.concat(F.rpad(digits, whole_len, "0"), F.lit(".0")))
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, positive).otherwise(negative)
    return F.when(neg, F.concat(F.lit("-"), plain)).otherwise(plain)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable, so a
    long expression can refer to it many times without copying its subtree."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _scientific_candidate(d: Column) -> Column:
    """The shortest ``%.{p}e`` form of ``d`` that reads back to the same double,
    rewritten to Java's ``d.dddE±x`` notation."""
    shorter = F.coalesce(*[
        F.when(F.format_string(f"%.{p}e", d).cast("double") == d, F.format_string(f"%.{p}e", d))
        for p in range(0, 17)
    ])
    return let(shorter, lambda s: F.regexp_replace(
        F.regexp_replace(F.regexp_replace(s, r"e\+?", "E"), r"E0+(\d)", "E$1"), r"E-0+(\d)", "E-$1"))


def _integral_candidate(d: Column) -> Column:
    """For 2^53 <= |d| < 2^63 the double is an integer, held exactly by a
    bigint. Its correctly rounded 15-, 16- and 17-digit forms are tried in
    that order; the first that reads back to ``d`` is returned as plain
    digits with '.0'; NULL outside that range or when none does."""
    exact = F.when((F.abs(d) >= 2.0 ** 53) & (F.abs(d) < 2.0 ** 63), d.try_cast("bigint"))
    dec = exact.cast("decimal(38,0)")
    n = F.length(F.abs(exact).cast("string"))
    options = []
    for length in (15, 16, 17):
        rounded = F.coalesce(*[F.when(n == nd, F.bround(dec, -(nd - length))) for nd in range(16, 20)])
        options.append(F.when(rounded.cast("double") == d, F.concat(rounded.cast("decimal(38,0)").cast("string"),
                                                                      F.lit(".0"))))
    return F.coalesce(*options)


def shortest_double_text(c: Column) -> Column:
    """Shortest decimal that reads back to the same double, at least one digit
    after the point and no exponent (``12.0``, ``317.91``, ``10000000.0``).

    Java's ``Double.toString`` round-trips and is usually shortest; when it
    prints 16 or more significant digits, integral values below 2^63 are
    rounded exactly from their bigint value, and other values search
    ``%.{p}e`` for a shorter form that reads back. Exponent forms are
    rewritten as plain decimals.
    """
    d = c.cast("double")
    java = d.cast("string")
    sig = F.length(F.regexp_replace(F.regexp_replace(
        F.substring_index(F.regexp_replace(java, "^-", ""), "E", 1), r"\.", ""), "^0+", ""))
    simple = ~java.contains("E") & (sig < 16)
    rare = let(F.when(sig >= 16, _scientific_candidate(d)).otherwise(java),
               lambda s: F.when(s.contains("E"), _plain_from_scientific(s)).otherwise(s))
    # Most values print with few characters, and need no count of their digits.
    short = (F.length(java) <= 16) & ~java.contains("E")
    return (F.when(short, java)
            .when(d.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(d), F.lit("NaN"))
            .when(simple, java)
            .when(sig >= 16, F.coalesce(_integral_candidate(d), rare))
            .otherwise(rare))


def value_text(c: Column, data_type: T.DataType, bool_style: str = "lower") -> Column:
    """Text form of one typed value: strings as stored, integers in plain digits,
    doubles in shortest form, booleans ``true``/``false`` (or ``True``/``False``
    with ``bool_style='title'``), timestamps ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return shortest_double_text(c)
    if isinstance(data_type, T.BooleanType):
        if bool_style == "title":
            return F.when(c, F.lit("True")).when(~c, F.lit("False"))
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        ts = c.cast("timestamp_ntz")
        micros = F.date_format(ts, "SSSSSS")
        return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
            F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                     F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit(""))))
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def iso_timestamp(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` only when microseconds are not zero."""
    micros = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"),
                 F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit(""))))
