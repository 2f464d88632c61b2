"""Convert texts to templates by replacing numbers, names and units with typed placeholders.

A word's type never depends on its context, so a passage has the same template wherever it appears.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Matches a run of letters, a number with separators, a symbol, or one character of an unspaced script.
_TOKEN_PATTERN = (
    r"[a-zA-Z]++(?![^\x00-\x7f])|[\p{L}\p{M}&&[^\u3040-\u9fff]]++"
    r"|[0-9]++(?:[.,][0-9]++)*+|[\p{L}\p{N}\p{Sc}%°]"
)

# Numbers commonly spelled out in English questions.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
_UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ ₩ cent cents dollar dollars euro euros yen
    % percent ° degree degrees
""".split()

# Common English sentence starters, which are capitalised but are not names.
_SENTENCE_STARTERS = """
    the an this that these those there each every all some no
    he she it we you they his her its our your their
    what which who when where why how
    and but or so if then after before while because
    as at by for from in of on to with
    is are was were be do does did has have can find given let suppose calculate
""".split()


def is_placeholder(token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return token.isin(NUMBER, NAME, UNIT)


def with_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: the lowercased ``words`` and the ``template``.

    Punctuation and whitespace are dropped. A name starts with an uppercase letter followed by a
    lowercase one, so no names are detected in all-uppercase or all-lowercase text.
    """

    def to_template_token(raw_word: Column, word: Column) -> Column:
        is_name = (
            (raw_word != word)
            & ~word.isin(_SENTENCE_STARTERS)
            & raw_word.rlike(r"^\p{Lu}\p{Ll}")
        )
        return (
            when(((word < ":") & (word >= "0")) | word.isin(_NUMBER_WORDS), NUMBER)
            .when(word.isin(_UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    return (
        texts.withColumn("written", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("written", lambda raw_word: lower(raw_word)))
        .withColumn("template", zip_with("written", "words", to_template_token))
        .drop("text", "written")
    )


def template_windows(templates: DataFrame, widths: Column) -> DataFrame:
    """Return one row per sliding window for each of ``widths``, with its 1-based start ``at`` and
    ``window`` hash. ``words`` and ``template`` are sliced to the window; other columns are kept.
    """
    last_start = size("template") - col("width") + 1
    sliced_cols = {
        name: F.slice(name, col("at"), col("width")) for name in ("words", "template")
    }
    return (
        templates.withColumn("width", explode(widths))
        .withColumn("at", explode(when(last_start >= 1, sequence(lit(1), last_start))))
        .withColumns(sliced_cols | {"window": xxhash64(sliced_cols["template"])})
        .drop("width")
    )
