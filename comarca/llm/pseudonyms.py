"""Personal data in texts replaced by keyed pseudonyms of the same format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Personal data and credentials, each as it is written in texts.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ -]?\(?[0-9]{3}\)?[ -]?[0-9]{3}[ -]?[0-9]{4}(?![0-9])",
    "national_phone": r"(?<![0-9+]|[0-9][ .-])(?:1[ .-])?(?:\([0-9]{3}\)[ -]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[ .-][0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "date": r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "other_date": r"(?<![0-9]|[0-9][/.-])(?:[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}|[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}|"
                  r"[0-9]{1,2}(?:/[0-9]{1,2}/|\.[0-9]{1,2}\.|-[0-9]{1,2}-)[0-9]{4})(?![0-9]|[/.-][0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})(?![0-9])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "access_key": r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])",
    "token": r"(?<![A-Za-z0-9])[0-9A-Fa-f]{40}(?![A-Za-z0-9])",
}
ROUNDS = 8
# The calendar repeats after 146,097 days, which are 189 times 773.
CALENDAR_START, CALENDAR = "1800-01-01", (189, 773)


def _permuted(number: str, high: int, low: int, kind: str) -> str:
    """SQL for a keyed permutation of the numbers below ``high * low``.

    A Feistel network: in turns, one part is shifted by a keyed hash of the other.
    """
    shift = f"bigint(conv(substring(sha2(concat_ws(':', secret, '{kind}', i, {{}}), 256), 1, 15), 16, 10))"
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('a', bigint({number}) div {low}, "
            f"'b', bigint({number}) % {low}), (s, i) -> if(i % 2 = 1, "
            f"named_struct('a', (s.a + {shift.format('s.b')} % {high}) % {high}, 'b', s.b), "
            f"named_struct('a', s.a, 'b', (s.b + {shift.format('s.a')} % {low}) % {low})), "
            f"s -> s.a * {low} + s.b)")


def _refilled(digits: str) -> str:
    """SQL that writes ``digits`` into the places of the value's last digits."""
    left = "length(regexp_replace(substring(value, i + 1), '[^0-9]', ''))"
    return (f"transform(array({digits}), d -> array_join(transform(split(value, ''), (c, i) -> "
            f"if(c between '0' and '9' and {left} <= length(d), substring(d, length(d) - {left} + 1, 1), c)), ''))[0]")


def _check_sum(digits: str, doubled: int) -> str:
    """SQL for the sum in which every second digit from the right counts double."""
    return (f"aggregate(transform(split(reverse({digits}), ''), (c, i) -> if(i % 2 = {doubled}, "
            "int(c) * 2 - if(int(c) > 4, 9, 0), int(c))), 0, (x, y) -> x + y)")


def _card(digits: str) -> str:
    """SQL for a card number: all but the check digit are permuted, by length."""
    cases = " ".join(
        f"when {n} then lpad(string({_permuted(f'substring({digits}, 1, {n - 1})', 10 ** ((n - 1) // 2), 10 ** (n // 2), f'card{n}')}), {n - 1}, '0')"
        for n in range(13, 20))
    body = f"case length({digits}) {cases} end"
    return f"transform(array({body}), p -> concat(p, (10 - {_check_sum('p', 0)} % 10) % 10))[0]"


def _other_date() -> str:
    """SQL for a date in another order than year-month-day, or with other signs between.

    Of two leading numbers the first is the day, unless only the second can be.
    """
    parts = "split(value, '[/.-]')"
    order = (f"case when length({parts}[0]) = 4 then array('yyyy', 'MM', 'dd') "
             f"when int({parts}[1]) > 12 then array('MM', 'dd', 'yyyy') else array('dd', 'MM', 'yyyy') end")
    part = f"lpad({parts}[int(array_position(x, '{{}}')) - 1], 2, '0')"
    iso = f"concat_ws('-', {parts}[int(array_position(x, 'yyyy')) - 1], {part.format('MM')}, {part.format('dd')})"
    day = f"datediff(try_to_date({iso}), date'{CALENDAR_START}')"
    shape = "array_join(x, regexp_extract(value, '[/.-]', 0))"
    # A value with a single digit is written without leading zeros.
    shape = f"if(length(value) = 10, {shape}, replace(replace({shape}, 'MM', 'M'), 'dd', 'd'))"
    return (f"transform(array({order}), x -> if(coalesce({day} between 0 and {CALENDAR[0] * CALENDAR[1] - 1}, false), "
            f"date_format(date_add(date'{CALENDAR_START}', int({_permuted(day, *CALENDAR, 'date')})), {shape}), value))[0]")


def pseudonym_sql() -> str:
    """SQL for the pseudonym of ``value`` under ``secret``; invalid numbers and dates stay."""
    digits = "regexp_replace(value, '[^0-9]', '')"
    octets = "transform(split(value, '[.]'), o -> bigint(o))"
    number = f"aggregate({octets}, 0L, (x, o) -> x * 256 + o)"
    day = f"datediff(to_date(value), date'{CALENDAR_START}')"
    days = CALENDAR[0] * CALENDAR[1]
    phone = _permuted(f"right({digits}, 10)", 10**5, 10**5, "phone")
    social = _permuted(digits, 10**4, 10**5, "social")
    hashed = "sha2(concat_ws(':', secret, lower(value)), 256)"
    return f"""case
        when value like '%@%' then concat('user.', substring({hashed}, 1, 12), '@mail.invalid')
        when value like '+%' then {_refilled(f"lpad(string({phone}), 10, '0')")}
        when value rlike '^AKIA' then concat('AKIA', upper(substring({hashed}, 1, 16)))
        when value rlike '^[0-9A-Fa-f]{{40}}$' then
            if(value = upper(value) and value != lower(value), upper(substring({hashed}, 1, 40)), substring({hashed}, 1, 40))
        when value rlike '^(1[ .-])?([(][0-9]{{3}}[)][ -]?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}$' then
            {_refilled(f"lpad(string({phone}), 10, '0')")}
        when value rlike '^([0-9]{{1,2}}[/.-][0-9]{{1,2}}[/.-][0-9]{{4}}|[0-9]{{4}}[/.][0-9]{{1,2}}[/.][0-9]{{1,2}})$' then {_other_date()}
        when value rlike '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' then
            if(try_to_date(value) is not null and {day.replace('to_date', 'try_to_date')} between 0 and {days - 1},
               string(date_add(date'{CALENDAR_START}', int({_permuted(day.replace('to_date', 'try_to_date'), *CALENDAR, 'date')}))), value)
        when value rlike '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' then {_refilled(f"lpad(string({social}), 9, '0')")}
        when value like '%.%' then if(array_max({octets}) < 256,
            transform(array({_permuted(number, 65536, 65536, 'address')}), n -> concat_ws('.', n div 16777216,
                n div 65536 % 256, n div 256 % 256, n % 256))[0], value)
        when {_check_sum(digits, 1)} % 10 = 0 then {_refilled(_card(digits))}
        else value end"""


def pseudonymise(docs: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data in whole texts, with DataFrame functions only.

    Card numbers that pass their check digit, phone and social security numbers,
    network addresses and existing dates are permuted within their format by a
    Feistel network keyed with ``secret``: different values keep different
    pseudonyms, equal values get equal ones in every document, and a card
    number's check digit is right again. Only dates written in different
    orders may share a pseudonym, as 12/25/2020 and 7/8/2020 do not tell theirs.
    E-mail addresses, access keys and
    tokens, which are not numbers, get a keyed hash.

    Returns per row ``doc_id``, ``text`` and ``n_replaced``. Null texts stay
    null with 0 replaced; texts without personal data are unchanged.
    """
    pattern = F.lit("|".join(PATTERNS.values()))
    found = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
             .withColumn("secret", F.lit(secret))
             .withColumn("found", F.when(F.col("text").rlike("[0-9@]|AKIA"), F.regexp_extract_all("text", pattern, F.lit(0)))))
    hidden = F.expr(f"transform(found, value -> {pseudonym_sql()})")
    pieces = F.when(F.size("found") > 0, F.split("text", "|".join(PATTERNS.values())))
    return (found.withColumn("hidden", F.when(F.size("found") > 0, hidden)).withColumn("pieces", pieces)
            .selectExpr("doc_id", "if(hidden is null, text, array_join(zip_with(pieces, hidden, "
                        "(a, b) -> concat(a, coalesce(b, ''))), '')) as text",
                        "bigint(coalesce(size(filter(arrays_zip(found, hidden), x -> x.found != x.hidden)), 0)) as n_replaced"))
