"""Parse JSON with mixed-type fields without leaving the JVM.

Producers send numbers, strings and booleans under the same key, and the type matters: ``70``
raises an alert and ``"70"`` does not, ``900`` is an integer and ``900.0`` is not, and a null is
not a missing key. ``from_json`` alone loses all three distinctions, so a regex first rewrites
every scalar member of the document into a string *token* that preserves its type and exact text:

    "70"  ->  " 70"      a string: a space, then its text
    70.0  ->  "70.0 "    a number, true, false or null: the literal, then a space

An array or object read as a token yields its JSON text, and a missing key yields SQL null.

These helpers take and return Spark SQL expression strings. The expressions nest deeply, and a
string reaches the JVM in one call where the equivalent Column tree would take thousands.
"""

# A quote right after a word character can only close a string; before a colon it closes a key.
_KEY_SEPARATOR = r'"(?<=\w")[ \t\r\n]*:[ \t\r\n]*'
_STRING = r'"([^"\\]*(?:\\.[^"\\]*)*+)"'
_LITERAL = r"(-?(?:[1-9]\d*|0)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|null)"
_OVER_19_DIGITS = r"^-?[0.]*[1-9](?:\.?\d){18}[\d.]*[1-9]"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'corrupt')"
)


def tokenize_json(text: str) -> str:
    """Rewrite scalar members as tokens. The result is valid JSON if and only if ``text`` is."""
    return f"""regexp_replace({text}, r'{_KEY_SEPARATOR}(?:{_STRING}|{_LITERAL})', '":"$2 $1"')"""


def parse_object(document: str, fields: str) -> str:
    """Parse tokenized JSON into a struct of ``fields``; null unless it is one matching object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the document
    is wrapped in a three-element array, between two sentinels that tokenized JSON cannot contain.
    """
    wrapped = f"""concat('{{"parts":[{{"seal":"intact"}},', {document}, ',{{"seal":"intact"}}]}}')"""
    schema = f"parts array<struct<seal string, {fields}>>, corrupt string"
    return f"""transform(
        array(from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})),
        doc -> CASE WHEN doc.corrupt IS NULL AND size(doc.parts) = 3
                     AND get(doc.parts, 0).seal = 'intact' AND get(doc.parts, 2).seal = 'intact'
                    THEN get(doc.parts, 1) END)[0]"""


def is_string(token: str) -> str:
    """Check whether the token is a JSON string."""
    return f"startswith({token}, ' ')"


def is_number(token: str) -> str:
    """Check whether the token starts with a minus sign or a digit."""
    return f"({token} >= '-' AND {token} < ':')"


def is_integer(token: str) -> str:
    """Check whether the token is a number written without a fraction or exponent."""
    has_float_syntax = " OR ".join(f"contains({token}, '{char}')" for char in ".eE")
    return f"({is_number(token)} AND NOT ({has_float_syntax}))"


def is_boolean(token: str) -> str:
    """Check whether the token is a JSON boolean."""
    return f"({token} IN ('true ', 'false '))"


def is_null(token: str) -> str:
    """Check whether the token is a JSON null, as opposed to a missing key."""
    return f"({token} = 'null ')"


def is_list(token: str) -> str:
    """Check whether the token is a JSON array."""
    return f"startswith({token}, '[')"


def is_scalar(token: str) -> str:
    """Check whether the token is a number, a string or a boolean."""
    return f"({is_number(token)} OR {is_string(token)} OR {is_boolean(token)})"


def kind(token: str) -> str:
    """Return the token's type: integer, float, string, boolean or other."""
    return f"""CASE WHEN {is_integer(token)} THEN 'integer'
                    WHEN {is_number(token)} THEN 'float'
                    WHEN {is_string(token)} THEN 'string'
                    WHEN {is_boolean(token)} THEN 'boolean'
                    ELSE 'other' END"""


def as_string(token: str) -> str:
    """Return the value of a string token, or null for other types."""
    return f"CASE WHEN {is_string(token)} THEN substr({token}, 2) END"


def as_boolean(token: str) -> str:
    """Return the value of a boolean token, or null for other types."""
    return f"CASE WHEN {is_boolean(token)} THEN {token} = 'true ' END"


def as_double(token: str) -> str:
    """Cast a numeric token to the nearest double, or return null for other types."""
    return f"CASE WHEN {is_number(token)} THEN try_cast({token} AS DOUBLE) END"


def as_whole_number(token: str) -> str:
    """Cast a whole number such as 5, 5.0 or 5e3 losslessly to BIGINT; otherwise return null."""
    decimal_expr = f"try_cast({token} AS DECIMAL(38, 19))"
    return f"""CASE WHEN {is_integer(token)} THEN try_cast({token} AS BIGINT)
                    WHEN NOT {is_number(token)} OR {token} RLIKE r'{_OVER_19_DIGITS}' THEN NULL
                    WHEN {token} RLIKE '^-?[0.]+[eE ]' THEN 0L
                    WHEN abs(try_cast({token} AS DOUBLE)) < 1 THEN NULL
                    WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS BIGINT) END"""


def as_integer_field(token: str) -> str:
    """Cast like :func:`as_whole_number`, but also accept a string of ASCII digits."""
    return rf"""CASE WHEN NOT {is_string(token)} THEN {as_whole_number(token)}
                     WHEN {token} RLIKE r'^ [0-9]+\z' THEN try_cast({token} AS BIGINT) END"""


def as_text(token: str) -> str:
    """Format the value for logs: floats with six decimals, and non-scalars as unknown_type."""
    return f"""CASE WHEN {is_string(token)} THEN substr({token}, 2)
                    WHEN {is_boolean(token)} OR {is_integer(token)} THEN rtrim({token})
                    WHEN {is_number(token)} THEN {_sign(token)} || {_format_six_decimals(_size(token))}
                    ELSE 'unknown_type' END"""


def as_truncated_text(token: str) -> str:
    """Format a number of any magnitude truncated toward zero, or return null for other types."""
    return f"""CASE WHEN NOT {is_number(token)} THEN NULL
                    WHEN {_size(token)} < 1 THEN '0'
                    WHEN {is_integer(token)} THEN rtrim({token})
                    ELSE {_sign(token)} || {_format_integer_part(_size(token))} END"""


def _sign(token: str) -> str:
    return f"if(startswith({token}, '-'), '-', '')"


def _size(token: str) -> str:
    return f"abs(try_cast({token} AS DOUBLE))"


def _format_six_decimals(value: str) -> str:
    """Format a non-negative double to six decimal places, rounding half to even.

    Java prints the shortest digits that identify a double and pads them with zeros. From 2^33 up,
    those end before the sixth decimal, so the integer and fractional parts are formatted separately.
    """
    return f"""CASE WHEN {value} < {2**33} THEN format_number({value}, '0.000000')
                    WHEN {value} = double('inf') THEN 'inf'
                    ELSE {_format_integer_part(value)} || format_number({value} % 1, '.000000') END"""


def _format_integer_part(value: str) -> str:
    """Return the exact decimal digits of the integer part of a non-negative double.

    Values too large for 64 bits are halved until they fit, then doubled back using arithmetic on
    18-digit groups; 18 such groups are enough for the largest double.
    """
    base = 10**18
    shift = f"(int(log2({value})) - 56)"
    padded_digits = f"""aggregate(
        sequence(1, {shift}),
        concat(array_repeat(0L, 17), array(try_cast({value} / pow(2, {shift}) AS BIGINT))),
        (groups, step) -> transform(groups, (digits, place) ->
            digits * 2 % {base} + if(get(groups, place + 1) >= {base // 2}, 1, 0)),
        groups -> array_join(transform(groups, digits -> lpad(string(digits), 18, '0')), ''))"""
    return f"""CASE WHEN {value} < {2**62} THEN string(try_cast({value} AS BIGINT))
                    WHEN {value} = double('inf') THEN 'inf'
                    ELSE trim(LEADING '0' FROM {padded_digits}) END"""
