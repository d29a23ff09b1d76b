"""Performer name extraction from titles, using counts over all titles to resolve ambiguous wording.

A title is split into *parts*, such as a series, an act and a programme, in any order. Each part is split into *pieces*,
one per line-up entry. A piece is a name, optionally followed by a band word such as `Trio`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    get,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    row_number,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from gigboard.functions.text import BAND_WORDS, LINE_UP_SEPARATOR
from gigboard.workspace import prepare_for_skew_join, stage

_ASIDE_PATTERN = r'"[^"]*"|“[^”]*”|<[^>]*>|\([^)]*\)|\[[^\]]*\]'
_PART_SEPARATOR_PATTERN = (
    rf"{_ASIDE_PATTERN}|[’']s |: | [-–—\\|•·~] |\b\d\d?(?::\d\d)? ?[ap]m\b"
)
_NON_WORD_PATTERN = r"(?<![^ ])[^\p{L}\p{N} ]++(?![^ ])"

# Minimum number of distinct names a word must follow to be a band word, or a text must co-occur with to be a series.
_MIN_HOSTS = 5


def extract_billed_names(titles: DataFrame) -> DataFrame:
    """Extract `(folded, name, is_leader)` from distinct normalized (`folded`) titles.

    The leader is the first name in the part most likely to be an act. In order of preference, that is a name billed in
    any title with a band word, as a guest or alone; a name that is not quoted, bracketed or a series; or the first name.
    Text before a band word is treated as descriptive, as in `Big Band`, if it follows a possessive or co-occurs with
    several names. If no name is found, the whole title is used as the leader.
    """
    pieces = stage(_split_into_pieces(titles), "pieces")
    mentions = stage(pieces.join(_names(pieces), "piece"), "mentions")
    is_first_piece = col("place") == 0
    follows_possessive = translate("folded", "’", "'").contains(
        concat(lit("'s "), "piece")
    )
    n_cooccurring = count_distinct(when(is_first_piece, col("beside")))
    has_band_word = col("name") != col("piece")
    leads_band = bool_or(has_band_word & (col("part_no") == 0)) | (
        bool_or(has_band_word & ~follows_possessive) & (n_cooccurring < 2)
    )
    name_flags = mentions.groupBy("name").agg(
        (leads_band | bool_or(~is_first_piece | (col("n_parts") == 1))).alias(
            "is_musician"
        ),
        (n_cooccurring >= _MIN_HOSTS).alias("is_series"),
    )
    leader_window = Window.partitionBy("folded").orderBy(
        "place",
        desc("is_musician"),
        "is_aside",
        col("is_series") & ~col("is_musician"),
        "part_no",
    )
    billed_names = (
        mentions.join(prepare_for_skew_join(name_flags), "name")
        .withColumn("is_leader", row_number().over(leader_window) == 1)
        .filter("is_leader OR is_musician")
    )
    return titles.join(billed_names, "folded", "left").select(
        "folded",
        coalesce("name", "folded").alias("name"),
        coalesce("is_leader", lit(True)).alias("is_leader"),
    )


def _split_into_pieces(titles: DataFrame) -> DataFrame:
    """Explode titles into one row per `piece`, with its index within its part (`place`).

    `beside` is the first piece of the title's first other part.
    """

    def parse_parts(texts: Column, is_aside: bool) -> Column:
        def parse_line_up(text: Column) -> Column:
            pieces = split(concat(lit(" "), text), f"{LINE_UP_SEPARATOR}| / | \\+ ")
            cleaned = transform(
                pieces,
                lambda piece: trim(
                    regexp_replace(piece, f"(?: *{_NON_WORD_PATTERN})+", "")
                ),
            )
            valid_pieces = F.filter(cleaned, lambda piece: piece.rlike(r"\p{L}"))
            return struct(lit(is_aside).alias("is_aside"), valid_pieces.alias("pieces"))

        return F.filter(
            transform(texts, parse_line_up), lambda part: array_size(part["pieces"]) > 0
        )

    enclosed = regexp_extract_all("folded", lit(_ASIDE_PATTERN), 0)
    asides = transform(enclosed, lambda text: regexp_replace(text, "^.|.$", ""))
    all_parts = concat(
        parse_parts(split("folded", _PART_SEPARATOR_PATTERN), False),
        parse_parts(asides, True),
    )
    cooccurring_piece = get("parts", (col("part_no") == 0).cast("int"))["pieces"][0]
    return (
        titles.select("folded", all_parts.alias("parts"))
        .select("*", posexplode("parts").alias("part_no", "part"))
        .select(
            "folded",
            "part_no",
            "part.*",
            array_size("parts").alias("n_parts"),
            cooccurring_piece.alias("beside"),
        )
        .select("*", posexplode("pieces").alias("place", "piece"))
        .drop("pieces")
    )


def _names(pieces: DataFrame) -> DataFrame:
    """Return `(piece, name)`, where `name` is the piece with any trailing band word removed.

    Besides `BAND_WORDS`, any word that often follows full names or surnames also billed without it is a band word.
    Short band words are fuzzy-matched only after such a name, so that `Mary Ann Brand` keeps the surname.
    """
    last_word = substring_index("piece", " ", -1)
    stem = regexp_substr("piece", lit(r"\A.+(?= [^ ]+\z)"))
    split_pieces = (
        pieces.select("piece")
        .distinct()
        .select("piece", last_word.alias("last"), stem.alias("stem"))
    )
    is_known_band_word = col("last").isin(*BAND_WORDS)
    full_names = split_pieces.select(
        when(is_known_band_word, col("stem")).otherwise(col("piece")).alias("name")
    )
    known_names = full_names.filter(col("name").contains(" ")).select(
        explode(array("name", substring_index("name", " ", -1))).alias("stem"),
        lit(True).alias("follows_name"),
    )
    split_pieces = split_pieces.join(known_names.distinct(), "stem", "left")
    n_names = count("follows_name")
    suffix_flags = split_pieces.groupBy("last").agg(
        ((n_names >= _MIN_HOSTS) & (n_names >= count("*") / 4)).alias("is_learnt")
    )

    def is_fuzzy_match(word: Column) -> Column:
        letters_per_edit = when(col("follows_name"), 3).otherwise(6)
        return levenshtein(col("last"), word) <= length(word) / letters_per_edit

    is_misspelt = col("stem").contains(" ") & exists(
        lit(list(BAND_WORDS)), is_fuzzy_match
    )
    name = coalesce(
        when(is_known_band_word | col("is_learnt") | is_misspelt, col("stem")), "piece"
    )
    return split_pieces.join(prepare_for_skew_join(suffix_flags), "last").select(
        "piece", name.alias("name")
    )
