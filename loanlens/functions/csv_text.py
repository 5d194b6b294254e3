"""SQL expressions that parse CSV content stored in a column.

Spark's CSV reader applies one header to every file in a scan and provides no record numbers, while landed
files each have their own schema. These expressions parse such files inside the JVM.
"""

from __future__ import annotations

import codecs

from loanlens.functions import sql

# All quantifiers are possessive, so Java matches iteratively and long fields cannot overflow the stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED}'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD = rf"{_LINE_WITHOUT_QUOTES}|(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
_UNTERMINATED_RECORD = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_PLAIN_FIELD = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
_PLAIN_LINE = rf"\A(?:(?![\x00-\x20]*+\z){_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+)?\r?\z"

# Charsets supported by Spark, keyed by Python codec name.
_SPARK_CHARSETS = {
    "utf-8": "UTF-8",
    "utf-8-sig": "UTF-8",
    "iso8859-1": "ISO-8859-1",
    "utf-16": "UTF-16",
    "utf-16-be": "UTF-16BE",
    "utf-16-le": "UTF-16LE",
    "utf-32": "UTF-32",
}


def get_spark_charset(encoding: str) -> str:
    """Return the Spark charset for an encoding.

    Unsupported single-byte encodings, such as cp1252, fall back to ISO-8859-1 and then need ``transcode``.
    """
    return _SPARK_CHARSETS.get(codecs.lookup(encoding).name, "ISO-8859-1")


def get_transcoding_map(encoding: str) -> dict[int, str]:
    """Map each byte that ``encoding`` decodes differently from its Spark charset to the correct character."""
    if codecs.lookup(encoding).name in _SPARK_CHARSETS:
        return {}
    char_by_byte = {
        byte: codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    }
    if any(
        len(char) != 1 or (byte < 128 and char != chr(byte))
        for byte, char in char_by_byte.items()
    ):
        raise ValueError(
            f"{encoding} is neither Unicode nor a single-byte extension of ASCII"
        )
    return {byte: char for byte, char in char_by_byte.items() if char != chr(byte)}


def transcode(text: str, encoding: str) -> str:
    """Correct text that was decoded with ``get_spark_charset(encoding)`` instead of ``encoding``."""
    replacements = get_transcoding_map(encoding)
    from_chars = sql.text("".join(map(chr, replacements)))
    to_chars = sql.text("".join(replacements.values()))
    return f"translate({text}, {from_chars}, {to_chars})" if replacements else text


def decode(content: str, encoding: str = "UTF-8") -> str:
    """Decode bytes to a string. Invalid UTF-8 sequences become U+FFFD instead of failing the job."""
    if get_spark_charset(encoding) == "UTF-8":
        return f"make_valid_utf8(string({content}))"
    return transcode(f"decode({content}, '{get_spark_charset(encoding)}')", encoding)


def is_plain_line(line: str) -> str:
    """Check that a line is empty, or a non-blank record with quotes only around whole fields and CR only at the end."""
    has_quote = f"""contains({line}, '"')"""
    has_embedded_cr = f"instr({line}, '\\r') NOT IN (0, length({line}))"
    return f"(NOT ({has_quote} OR {has_embedded_cr} OR ascii({line}) <= 32) OR {line} RLIKE {sql.text(_PLAIN_LINE)})"


def has_unclosed_quote(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return f"({line}) RLIKE {sql.text(_UNTERMINATED_RECORD)}"


def strip_bom(content: str) -> str:
    """Remove a leading UTF-8 byte-order mark from binary content."""
    return f"if(substr({content}, 1, 3) = X'EFBBBF', substr({content}, 4), {content})"


def records(text: str) -> str:
    """Split CSV text into an array of header and records, skipping empty lines and keeping quoted line breaks."""
    return f"regexp_extract_all({text}, {sql.text(_RECORD)}, 0)"


def fields(record: str) -> str:
    """Split a record into an array of unquoted fields."""
    quoted_pattern = sql.text(_QUOTED_FIELD)
    unquoted_field = f"""concat(
        replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"'), regexp_extract(field, {quoted_pattern}, 2))"""
    return f"""if(
        contains({record}, '"'),
        transform(
            regexp_extract_all(concat(',', {record}), {sql.text(f",({_FIELD})")}, 1),
            field -> if(startswith(field, '"'), {unquoted_field}, field)),
        split({record}, ',', -1))"""
