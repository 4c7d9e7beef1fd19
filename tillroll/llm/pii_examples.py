"""Synthetic sentences containing PII and hard negatives, for training when no annotated data is available."""

import string
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    inline,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.expressions import let
from tillroll.llm.pii_patterns import CANDIDATE_MATCHERS, passes_luhn

# Character set for each mask placeholder. A trailing ! is a Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
_PREFIXES = ["", "Please note the", "As agreed, my", "Siehe auch", "Voici le", "It was"]
_SEPARATORS = [" ", ": ", " is ", ' = "', " no. ", "\n"]
_SUFFIXES = ["", ".", ", thanks", " and more", '" here', "\nNext line", " 2024"]


class _Format(NamedTuple):
    """Value masks for one PII kind (None for negatives), and the percentage of values preceded by a cue word."""

    kind: str | None
    masks: list[str]
    cued_percent: int
    cues: tuple[str, ...] = ()


_COMMERCE_CUES = (
    "order",
    "invoice",
    "ref",
    "serial",
    "tracking",
    "sku",
    "item",
    "isbn",
)
_DIGEST_CUES = ("commit", "sha", "checksum", "hash", "revision", "uuid")
_FORMATS = (
    _Format(
        "mailbox",
        ["~~~~~ at ~~~~~~ dot com", "~~~.~~~~[at]~~~~[dot]org", "~~~~## (at) ~~~~~.de"],
        40,
    ),
    _Format(
        "host",
        ["2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%", "fe80::%%%%:%%%%", "%%:%%:%%:%%:%%:%%"],
        40,
    ),
    _Format(
        "account",
        ["4##############!", "5##############!", "2##############!", "37############!"],
        30,
    ),
    _Format(
        "account",
        [
            "4### #### #### ###!",
            "5###-####-####-###!",
            "37## ###### ####!",
            "4###########!",
        ],
        50,
    ),
    _Format("account", ["4### #### #### ####", "5###############"], 100),
    _Format(
        "telephone",
        ["(###) 555-####", "###-555-####", "+1 (###) 555-####", "###.555.####"],
        30,
    ),
    _Format(
        "telephone",
        ["0## #### ####", "0# ## ## ## ##", "+## ### #######", "0###/#######"],
        50,
    ),
    _Format("telephone", ["##########", "### ### ###", "0##########"], 100),
    _Format("identity", ["###-##-####"], 40),
    _Format("identity", ["#########", "### ## ####"], 100),
    _Format(
        "iban",
        [
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "FR#########################",
        ],
        50,
    ),
    _Format(
        "secret",
        ["%" * 32, "%" * 40, "%" * 64, "#" + "*" * 23, "#" + "*" * 39, "#^" * 20],
        100,
    ),
    _Format("secret", ["~~_#" + "*" * 31, "~~~_#" + "*" * 35], 30),
    _Format(
        None,
        ["~~~~~ at ~~~~~~~.com", "~~~~~~~~ at www.~~~~.org"],
        30,
        ("see", "online", "available"),
    ),
    _Format(None, ["##:##:##", "#:##:##", "##:##:##:##"], 30, ("time", "at")),
    _Format(
        None,
        ["978##########", "17###########", "#" * 14, "#" * 16, "#" * 18],
        50,
        _COMMERCE_CUES,
    ),
    _Format(None, ["19## 19## 20## 20##", "####-####-####-####"], 50, _COMMERCE_CUES),
    _Format(None, ["#" * 8, "#" * 9, "#" * 10, "#" * 12], 30, _COMMERCE_CUES),
    _Format(
        None,
        ["## ### ###", "###.###.###", "##.######", "19##-20##", "#####-####"],
        20,
        ("total", "price"),
    ),
    _Format(
        None, ["###-###-####", "###-##-####", "^^##^^^^########"], 100, _COMMERCE_CUES
    ),
    _Format(
        None,
        ["%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
        50,
        _DIGEST_CUES,
    ),
    _Format(
        None,
        ["~~~~~-~~~-~~~~~~-~~~~-20##", "~~~~~~_~~~~~~~_~~~~_v#"],
        20,
        ("file", "page"),
    ),
)


def _random_choice(choices: Column, *salt: Column | str) -> Column:
    row_hash = xxhash64("id", *map(lit, salt))
    return let(
        choices, lambda options: options[pmod(row_hash, size(options)).cast("int")]
    )


def _fill_mask(mask: Column) -> Column:
    alphabets = create_map(*map(lit, chain(*_ALPHABETS.items())))

    def fill_placeholder(character: Column, index: Column) -> Column:
        return _random_choice(
            split(coalesce(alphabets[character], character), ""), "character", index
        )

    def with_check_digit(value: Column) -> Column:
        candidates = array(
            *(replace(value, lit("!"), lit(digit)) for digit in string.digits)
        )
        return when(
            value.endswith("!"), F.filter(candidates, passes_luhn)[0]
        ).otherwise(value)

    return let(
        array_join(transform(split(mask, ""), fill_placeholder), ""), with_check_digit
    )


def generate_annotated_examples(
    spark: SparkSession, count: int = 6000, first: int = 0
) -> DataFrame:
    """Generate ``count`` sentences as (text, spans), where spans holds the (kind, start, end) of any PII."""
    cues_by_kind = {matcher.kind: matcher.cues for matcher in CANDIDATE_MATCHERS}
    formats = [
        struct(
            lit(fmt.kind).cast("string").alias("kind"),
            lit(fmt.masks).alias("masks"),
            lit(fmt.cued_percent).alias("cued_percent"),
            lit(list(fmt.cues or cues_by_kind[fmt.kind])).alias("cues"),
        )
        for fmt in _FORMATS
    ]
    has_cue = pmod(xxhash64("id", lit("cued")), 100) < col("cued_percent")
    cue = when(
        has_cue,
        concat(
            _random_choice(col("cues"), "cue"), _random_choice(lit(_SEPARATORS), "link")
        ),
    ).otherwise("")
    sentences = (
        spark.range(first, first + count, numPartitions=1)
        .select("id", inline(array(_random_choice(array(*formats), "format"))))
        .withColumn(
            "before", concat_ws(" ", _random_choice(lit(_PREFIXES), "opening"), cue)
        )
        .withColumn("value", _fill_mask(_random_choice(col("masks"), "mask")))
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return sentences.select(
        concat("before", "value", _random_choice(lit(_SUFFIXES), "ending")).alias(
            "text"
        ),
        array_compact(array(when(col("kind").isNotNull(), span))).alias("spans"),
    )
