"""Convert text to templates by replacing numbers, units and names with typed slots.

A token is a number or a run of letters. Other characters are delimiters, except for currency,
percent and degree signs, which are units. A unit word is treated as a unit only directly after a
number. A name is a capitalised word that is not a common sentence starter. All other words are
lowercased. In scripts written without spaces, each character is a token.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Numbers written out in English.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, weight, volume, time, currency and more. Each may take a plural "s".
_UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yard mile
    mg g kg milligram gram kilogram kilo ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gallon
    ms sec second min minute h hr hour day week month year
    cent dollar euro peso rupee yen
    percent degree mph kph watt volt joule calorie kb mb gb
""".split()

# English words that are capitalised because they start a sentence or a question.
_SENTENCE_STARTERS = """
    After All An And Are As At Before But By Calculate Can Compute Determine Did Do Does Each Every
    Explain Find For From Given He Her His How If In Is It Its Let Of On She Solve Suppose That The
    Their Then There These They This To Was We What When Where Which While Who Why With Write You
""".split()

# Thai, Lao, Myanmar, Khmer, Japanese kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\x{20000}-\x{3FFFF}"
)

# The combining grapheme joiner, used to merge a multi-word slot into a single token.
WORD_JOINER = "\u034f"

# The leading space and the first alternative are only a fast path for the most common tokens.
_LETTER_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_TOKEN_PATTERN = (
    rf" ?([a-z]+(?:(?![\x00-\x40]){_LETTER_PATTERN}+)?|[0-9]++(?:[.,/:][0-9]++)*+(?:{WORD_JOINER}[A-Za-z]++)*+"
    rf"|{_LETTER_PATTERN}+|\p{{L}}\p{{M}}*|[\p{{Sc}}%°])"
)
_NON_NAME_PATTERN = "|".join(
    [*_SENTENCE_STARTERS, *(word.title() for word in _NUMBER_WORDS)]
)
_NUMBER_WORD_PATTERN = f"(?=[befhmnostz][aehilnouw])(?:{'|'.join(_NUMBER_WORDS)})"

# Separators within multi-word names and numbers. The name pattern also captures the preceding word.
_NAME_START_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?<!\p{{L}})(?!(?:{_NON_NAME_PATTERN})\b)"
_NAME_SEPARATOR_PATTERN = (
    rf"{_NAME_START_PATTERN}([\p{{L}}\p{{M}}]++)[ -](?={_NAME_START_PATTERN})"
)
_NUMBER_SEPARATOR_PATTERN = (
    rf"[ -](?i:(?:and (?<=(?:hundred|thousand) and ))?(?={_NUMBER_WORD_PATTERN}\b)"
    rf"(?<=(?:[0-9]|\b{_NUMBER_WORD_PATTERN})(?: and |[ -])))"
)

# Applied in this order to the tokens, each of which has a space on both sides.
_NAME_PATTERN = (
    rf" (?=\p{{Lu}}\p{{Ll}})(?!(?:{_NON_NAME_PATTERN})[ {WORD_JOINER}])[^ ]++"
)
_NUMBER_PATTERN = rf" (?:[0-9]|{_NUMBER_WORD_PATTERN}(?=[ {WORD_JOINER}]))[^ ]*+"
_UNIT_PATTERN = rf"{NUMBER} (?:{'|'.join(_UNIT_WORDS)})s?(?= )"
_UNIT_SYMBOL_PATTERN = r" [\p{Sc}%°]"


def tokenize(text: Column) -> Column:
    """Split text into tokens, preserving case."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 1)


def text_variants(text: Column) -> Column:
    """Return the text and, if different, a variant with multi-word names and numbers merged.

    The merged variant makes each a single token, so "twenty-five" can match "5" and "Mary Ann"
    can match "Tom". The original is still needed to keep the words of a title separate.
    """
    merged_text = regexp_replace(
        regexp_replace(text, _NUMBER_SEPARATOR_PATTERN, WORD_JOINER),
        _NAME_SEPARATOR_PATTERN,
        f"$1{WORD_JOINER}",
    )
    return array_distinct(array(text, merged_text))


def to_template(tokens: Column) -> Column:
    """Replace names, numbers and units with their slot types, and lowercase all other tokens."""
    padded_text = concat(lit(" "), concat_ws(" ", tokens), lit(" "))
    padded_text = lower(regexp_replace(padded_text, _NAME_PATTERN, f" {NAME}"))
    padded_text = regexp_replace(padded_text, _NUMBER_PATTERN, f" {NUMBER}")
    padded_text = regexp_replace(padded_text, _UNIT_PATTERN, f"{NUMBER} {UNIT}")
    return split(
        trim(regexp_replace(padded_text, _UNIT_SYMBOL_PATTERN, f" {UNIT}")), " "
    )


def joiner_signature(tokens: Column) -> Column:
    """Return a string encoding the number of words in each token except the last."""
    return regexp_replace(concat_ws(" ", tokens), rf"[^ ]++\z|[^ {WORD_JOINER}]++", "")


def is_slot(template_token: Column) -> Column:
    return template_token.startswith("<")
