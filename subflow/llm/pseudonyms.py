"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each value that passes its check is replaced by another valid value of the
same format, through a keyed permutation: a Feistel network over the digits.
Equal values get equal pseudonyms in every document, so records stay linked;
without the key they lead nowhere.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
# Dates are permuted among the days of these 200 years: 17 times 4297.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (17, 4297)
DATE_FORMATS = {
    r"\d{4}-\d{2}-\d{2}": "yyyy-MM-dd",
    r"\d{4}/\d{2}/\d{2}": "yyyy/MM/dd",
    # Only with a day after the 12th; other dates with slashes are read as day/month.
    r"(?:0[1-9]|1[0-2])/(?:1[3-9]|2\d|3[01])/\d{4}": "MM/dd/yyyy",
    r"\d{2}/\d{2}/\d{4}": "dd/MM/yyyy",
    r"\d{2}\.\d{2}\.\d{4}": "dd.MM.yyyy",
}
EMAIL = r"[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
CALLING_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
# Calling codes by how many digits follow them, where that is the same for all
# numbers.  It tells where a phone number ends if another number follows.
PHONE_DIGITS = {
    10: "1|7|30|44|52|57|58|90|91|92|98",
    9: "27|31|33|34|40|41|48|56|61|94|212|213|351|380|420|421",
    8: "45|47|65|216|852",
}
# Between two digits of a phone number, besides a blank.
PHONE_MARK = r"[./-]|[ .-]?\(|(?<=\(\d{1,5})\)[ .-]?"
PHONE = "|".join([
    *(rf"(?:\+|00(?=\d{{1,3}}[ .-]))(?:{codes})(?:[ .-]?\(0\))?(?:(?: |{PHONE_MARK})?\d){{{n}}}(?!\d)" for n, codes in PHONE_DIGITS.items()),
    # Other lengths: a blank after area code and a long group ends the number, and so does one before a single digit.
    rf"\+(?:(?:(?<! \d{{2,5}} \d{{7,9}}) |{PHONE_MARK})?\d){{8,15}}(?<! \d)(?!\d)",
    # National numbers with a leading 0.
    r"0[1-9](?:[ .-]\d\d){4}",
    r"(?:0[1-9]\d{0,3}[ ./-]|\(0[1-9]\d{0,3}\) ?)(?:\d{3}(?:[ .-]\d\d){2}|\d{3,4}[ .-]\d{3,4})(?!\d)",
    r"(?:0[1-9]\d{0,3}[ /-]|\(0[1-9]\d{0,3}\) ?)\d{5,8}",
    # North American numbers.
    r"(?:1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4})",
])
CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
SSN = r"\d{3}-\d{2}-\d{4}"
# Countries by the length of their IBANs, which tells them from a word that follows.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join([
    *(rf"(?:{countries})\d{{2}}(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Z0-9])" for n, countries in IBAN_COUNTRIES.items()),
    r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
])
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
# A value starts and ends where no letter, digit or further number part follows.
CANDIDATE = (
    r"(?<![\p{L}\p{N}_%+.@-])(?:" + "|".join([EMAIL, *DATE_FORMATS, SSN, CARD, PHONE, IBAN, ADDRESS]) + r")(?![\p{L}\p{N}_@]|[.-]\d)"
)


def keyed(key: str, kind: str, turn: str, value: str, below: str) -> str:
    """SQL: a number from 0 up to ``below`` that only the key foretells."""
    text = f"concat_ws(':', '{key}', '{kind}', {turn}, {value})"
    return f"pmod(cast(conv(substr(sha2({text}, 256), 1, 15), 16, 10) as bigint), {below})"


def permuted(key: str, kind: str, left: str, right: str, left_size: str, right_size: str) -> str:
    """SQL: a Feistel network over pairs of numbers below the two sizes.

    Every other round adds a keyed function of one half to the other, which can
    be undone, so different pairs stay different.
    """
    step_left = f"named_struct('l', pmod(s.l + {keyed(key, kind, 'i', 's.r', left_size)}, {left_size}), 'r', s.r)"
    step_right = f"named_struct('l', s.l, 'r', pmod(s.r + {keyed(key, kind, 'i', 's.l', right_size)}, {right_size}))"
    start = f"named_struct('l', cast({left} as bigint), 'r', cast({right} as bigint))"
    return f"aggregate(sequence(1, {ROUNDS}), {start}, (s, i) -> if(i % 2 = 1, {step_left}, {step_right}))"


def permuted_digits(key: str, kind: str, digits: str) -> str:
    """SQL: another string of as many digits (2 to 36)."""
    half, rest = f"(length({digits}) div 2)", f"(length({digits}) - length({digits}) div 2)"
    size = "cast(rpad('1', {} + 1, '0') as bigint)".format
    pair = permuted(key, kind, f"substr({digits}, 1, {half})", f"substr({digits}, {half} + 1)", size(half), size(rest))
    return f"transform(array({pair}), p -> concat(lpad(p.l, {half}, '0'), lpad(p.r, {rest}, '0')))[0]"


def permuted_number(key: str, kind: str, digits: str) -> str:
    """SQL: another number of as many digits (2 to 36), also without a leading 0."""
    half, rest = f"(length({digits}) div 2)", f"(length({digits}) - length({digits}) div 2)"
    least, size = f"cast(rpad('1', {half}, '0') as bigint)", f"cast(rpad('1', {rest} + 1, '0') as bigint)"
    pair = permuted(key, kind, f"substr({digits}, 1, {half}) - {least}", f"substr({digits}, {half} + 1)", f"(9 * {least})", size)
    return let("p", pair, f"concat(p.l + {least}, lpad(p.r, {rest}, '0'))")


def luhn_sum(digits: str) -> str:
    """SQL: the Luhn sum of digits, the last one counted once."""
    doubled = "(2 * d) div 10 + (2 * d) % 10"
    return (
        f"aggregate(split(reverse({digits}), ''), named_struct('n', 0L, 'even', false), "
        f"(s, c) -> transform(array(cast(c as int)), d -> named_struct('n', s.n + if(s.even, {doubled}, d), 'even', not s.even))[0], s -> s.n)"
    )


def iban_rest(text: str) -> str:
    """SQL: remainder by 97 of an IBAN without blanks, country and check digits last."""
    number = "if(c >= 'A', cast(ascii(c) - 55 as string), c)"
    return f"aggregate(split(concat(substr({text}, 5), substr({text}, 1, 4)), ''), 0L, (s, c) -> cast(concat(s, {number}) as bigint) % 97)"


def in_format(template: str, characters: str) -> str:
    """SQL: ``template`` with its letters and digits replaced one by one."""
    return (
        f"aggregate(split({template}, ''), named_struct('out', '', 'at', 1), (s, c) -> if(c rlike '[A-Z0-9]', "
        f"named_struct('out', concat(s.out, substr({characters}, s.at, 1)), 'at', s.at + 1), named_struct('out', concat(s.out, c), 'at', s.at)), s -> s.out)"
    )


def let(name: str, value: str, body: str) -> str:
    """SQL: ``body``, in which ``name`` stands for ``value``, computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pseudonym(key: str) -> str:
    """SQL: the pseudonym of the candidate ``m``, or ``m`` itself if it fails its check."""

    def whole(pattern: str) -> str:
        return f"m rlike r'^(?:{pattern})$'"

    digits = "regexp_replace(m, '[^0-9]', '')"
    cases = []
    mail = f"concat('user-', substr(sha2(concat_ws(':', '{key}', 'mail', lower(m)), 256), 1, 16), '@example.invalid')"
    cases.append(("contains(m, '@')", mail))
    a, b = DAY_FACTORS

    def other_day(d: str) -> str:
        return let("p", permuted(key, "date", f"{d} div {b}", f"{d} % {b}", str(a), str(b)), f"cast(p.l * {b} + p.r as int)")

    for pattern, form in DATE_FORMATS.items():
        day = f"datediff(cast(try_to_timestamp(m, '{form}') as date), date'{FIRST_DAY}')"
        moved = other_day("d")
        if form == "MM/dd/yyyy":
            # Go on to the next day of the permutation until it can't be read as day/month either.
            moved = f"aggregate(sequence(1, 64), {moved}, (w, j) -> if(day(date_add(date'{FIRST_DAY}', w)) > 12, w, {other_day('w')}))"
        moved = let("d", day, f"date_format(date_add(date'{FIRST_DAY}', {moved}), '{form}')")
        cases.append((whole(pattern), f"if({day} between 0 and {a * b - 1}, {moved}, m)"))
    ssn = permuted(key, "ssn", "(if(cast(substr(d, 1, 3) as int) > 666, 1, 0) * -1 + cast(substr(d, 1, 3) as int) - 1) * 99 + cast(substr(d, 4, 2) as int) - 1", "cast(substr(d, 6) as int) - 1", str(898 * 99), "9999")
    area = "p.l div 99 + 1 + if(p.l div 99 + 1 >= 666, 1, 0)"
    moved = let("d", digits, let("p", ssn, f"concat(lpad({area}, 3, '0'), '-', lpad(p.l % 99 + 1, 2, '0'), '-', lpad(p.r + 1, 4, '0'))"))
    cases.append((whole(SSN), f"if(m rlike '^(?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)', {moved}, m)"))
    # The calling code and zeros after it stay, so a number has one pseudonym with and without them.
    start = f"regexp_extract(m, r'^(?:(?:\\+|00){CALLING_CODE}|1(?=[ .-]))?[^1-9]*', 0)"
    number = let("t", "substr(m, length(c) + 1)", let("d", "regexp_replace(t, '[^0-9]', '')", f"if(length(d) > 1, concat(c, {in_format('t', permuted_number(key, 'phone', 'd'))}), m)"))
    cases.append((whole(PHONE), f"if(length({digits}) between 8 and 15, {let('c', start, number)}, m)"))
    # Its bank and account number keep their letters; the check digits follow.
    plain = "replace(m, ' ', '')"
    account = in_format("regexp_replace(substr(t, 5), '[A-Z]', '#')", permuted_digits(key, "iban", "regexp_replace(substr(t, 5), '[^0-9]', '')"))
    letters = "array_join(zip_with(split(a, ''), split(substr(t, 5), ''), (x, y) -> if(x = '#', y, x)), '')"
    check = "lpad(98 - " + iban_rest("concat(substr(t, 1, 2), '00', b)") + ", 2, '0')"
    iban = let("t", plain, let("a", account, let("b", letters, in_format("m", f"concat(substr(t, 1, 2), {check}, b)"))))
    enough = "length(regexp_replace(substr(m, 5), '[^0-9]', '')) between 2 and 36"
    cases.append((whole(IBAN), f"if({enough} and {iban_rest(plain)} = 1, {iban}, m)"))
    body = permuted_digits(key, "card", "substr(d, 1, length(d) - 1)")
    card = let("d", digits, let("b", body, in_format("m", f"concat(b, (10 - {luhn_sum("concat(b, '0')")} % 10) % 10)")))
    cases.append((whole(CARD), f"if({luhn_sum(digits)} % 10 = 0, {card}, m)"))
    octets = "transform(split(m, '[.]'), x -> cast(x as bigint))"
    pair = permuted(key, "address", "o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536", "65536")
    moved = let("o", octets, let("p", pair, "concat_ws('.', p.l div 256, p.l % 256, p.r div 256, p.r % 256)"))
    cases.append((whole(ADDRESS), f"if(forall({octets}, x -> x < 256), {moved}, m)"))
    return "case " + " ".join(f"when {test} then {value}" for test, value in cases) + " else m end"


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in place of the personal values in ``column``.

    Replaced are e-mail addresses, phone numbers of 8 to 15 digits, payment
    cards with a right check digit, IBANs with right check digits, US social
    security numbers, IPv4 addresses and calendar dates from 1900 to 2099.
    What fails its check, such as an order number of 16 digits, stays.  NULL
    and empty texts, and all other columns, stay as they are.

    A phone number is known by its calling code, or by its groups if it starts
    with 0 or is North American; digits without either could be anything and
    stay.  In countries with phone numbers of several lengths, a number that
    follows after a blank can be taken for their last group.
    """
    quoted = key.replace("\\", "\\\\").replace("'", "\\'")
    text = "`" + column.replace("`", "``") + "`"
    parts = f"named_struct('between', split({text}, r'{CANDIDATE}', -1), 'found', regexp_extract_all({text}, r'{CANDIDATE}', 0))"
    joined = f"array_join(zip_with(t.between, t.found, (b, m) -> concat(b, coalesce({pseudonym(quoted)}, ''))), '')"
    # Most texts have no digit and no @, so nothing to look for.
    return docs.withColumn(column, F.expr(f"if({text} rlike '[0-9@]', {let('t', parts, joined)}, {text})"))
