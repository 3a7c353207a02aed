"""Strict JSON parsing, and JSON serialization using the records' wire names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow.records import Field, Layout

# The parser's default limits would reject valid lines.
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    **_UNLIMITED_PARSER_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# The parser's limit on field name length is not configurable. This pattern matches each string in turn and
# captures its content, unless it is a well-formed name far too long to be one of the layout's fields.
_LONG_FIELD_NAME_PATTERN = (
    r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){1000,}+(?="[ \t\r\n]*+:)'
)
_NEXT_STRING_PATTERN = (
    rf'(?s)\G([^"]*+)"(?:{_LONG_FIELD_NAME_PATTERN}|((?:[^"\\]|\\.)*+))"'
)

# Values guaranteed to be valid for each type: integers too short to overflow and strings without escapes.
_PLAIN_VALUE_PATTERNS = {
    "bigint": r"-?(?:0|[1-9]\d{0,17})",
    "int": r"-?(?:0|[1-9]\d{0,8})",
    "string": r'"[^"\\\x00-\x1F]*+"',
    "boolean": "(?:true|false)",
}

# Patterns for each type after strings are marked with a leading space and their question marks are replaced.
# Any remaining question mark indicates an unpaired surrogate, which UTF-8 cannot encode.
_MARKED_VALUE_PATTERNS = {
    "bigint": r"\A-?\d+\z",
    "int": r"\A-?\d+\z",
    "string": r"\A [^?]*+\z",
    "boolean": r"\A(?:true|false)\z",
}


def parse_json_record(text: Column, layout: Layout) -> Column:
    """Parse ``text`` into a struct with the layout's wire names; null unless it is exactly one JSON object.

    A field is null if it is missing, null, of the wrong JSON type or not representable. Nearly all lines
    contain only the expected fields with simple values. A regex detects these and routes them to Spark's
    lenient parser, a fast path that costs a fraction of strict parsing.
    """
    field_regex = "|".join(
        f'"{f.wire_name}": ?{_PLAIN_VALUE_PATTERNS[f.type.simpleString()]}'
        for f in layout.fields
    )
    is_plain = text.rlike(
        rf"\A\{{(?:(?:{field_regex}), ?){{{len(layout.fields) - 1}}}(?:{field_regex})\}}\z"
    )
    return F.when(is_plain, F.from_json(text, layout.wire_struct)).otherwise(
        _parse_strict(text, layout)
    )


def to_json_line(record: Column, layout: Layout) -> Column:
    """Serialize a struct of the layout's columns as one compact JSON object."""
    return F.to_json(record.cast(layout.wire_struct))


def _parse_strict(text: Column, layout: Layout) -> Column:
    """Parse a line strictly, working around two lenient behaviors of Spark's parser.

    The parser ignores anything after the first value. The text is therefore parsed as the first element of
    an array whose second element is a sentinel that the text cannot forge: its own hash. The sentinel comes
    second only if the text is exactly one complete value.

    The parser also coerces any value to a string. A space is therefore inserted after every quote. Valid JSON
    stays valid and invalid JSON stays invalid, but only field names and actual strings start with a space.
    """
    sentinel = F.xxhash64(text).cast("string")
    text = F.when(
        F.octet_length(text) > 1000,
        F.regexp_replace(text, _NEXT_STRING_PATTERN, '$1"$2"'),
    ).otherwise(text)
    marked = F.regexp_replace(
        F.replace(text, F.lit('"'), F.lit('" ')), r"\?|(?<=u003)[fF]", "A"
    )
    wrapped = F.concat(
        F.lit('{"items":['), marked, F.lit(',{"seal":'), sentinel, F.lit("}]}")
    )
    fields_ddl = "".join(f"` {field.wire_name}` string, " for field in layout.fields)
    schema = f"items array<struct<{fields_ddl}seal string>>, error string"
    parsed = F.struct(
        F.from_json(wrapped, schema, _STRICT_PARSER_OPTIONS).alias("marked"),
        F.from_json(
            text,
            ", ".join(f"{f.wire_name} string" for f in layout.fields),
            _UNLIMITED_PARSER_OPTIONS,
        ).alias("plain"),
    )

    def validate_and_cast(result: Column) -> Column:
        first, second = [F.get(result["marked"]["items"], index) for index in (0, 1)]
        is_object = (
            first.isNotNull()
            & (second["seal"] == sentinel)
            & result["marked"]["error"].isNull()
        )
        fields = [
            _cast_strict(first[f" {f.wire_name}"], result["plain"][f.wire_name], f)
            for f in layout.fields
        ]
        return F.when(is_object, F.struct(*fields))

    # Bind the parsed values to a lambda variable so they are parsed once, however often they are referenced.
    return F.transform(F.array(parsed), validate_and_cast)[0]


def _cast_strict(marked: Column, plain: Column, field: Field) -> Column:
    matches_type = marked.rlike(_MARKED_VALUE_PATTERNS[field.type.simpleString()])
    return F.when(matches_type, plain.try_cast(field.type)).alias(field.wire_name)
