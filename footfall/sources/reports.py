"""Format and write the reports that the jobs publish."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    lit,
    sort_array,
    when,
)

from footfall.functions.layouts import (
    format_plain_number,
    format_quoted_list,
    format_quoted_tuple,
)
from footfall.operators.joins import lookup, union_all
from footfall.operators.ranking import with_row_number
from footfall.scratch import materialize
from footfall.sources.files import write_small_file
from footfall.sources.writers import (
    concat_text_chunks,
    write_csv,
    write_fragments,
    write_lines,
)

# Downstream consumers expect these exact header lines and section titles.
STATE_HEADER = "state,stars"
SIMILARITY_HEADER = "business_id_1, business_id_2, similarity"
PREDICTION_HEADER = "user_id, business_id, prediction"
CANDIDATES_TITLE = "Candidates"
FREQUENT_ITEMSETS_TITLE = "Frequent Itemsets"

_ITEMSET_LINE_KEYS = ["section", "size"]


def write_profile(profile: DataFrame, path: str) -> None:
    """Write the profile as a single JSON object, with array entries as ``[id, count]`` pairs."""

    def to_select_expr(name: str, data_type: str) -> str:
        if not data_type.startswith("array"):
            return name
        pair = "array(cast(entry.id AS variant), cast(entry.n AS variant))"
        return f"transform({name}, entry -> {pair}) AS {name}"

    report = profile.selectExpr(*(to_select_expr(*column) for column in profile.dtypes))
    report.write.json(path, ignoreNullFields=False)


def write_state_averages(ranking: DataFrame, path: str) -> None:
    """Write a CSV of states and their average star ratings, highest first."""
    write_csv(ranking, path, STATE_HEADER, ["rank"], quoted=True)


def write_similar_businesses(pairs: DataFrame, path: str) -> None:
    """Write a CSV of business pairs and their similarity, sorted by both ids."""
    write_csv(pairs, path, SIMILARITY_HEADER, ["business_id_1", "business_id_2"])


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write a CSV with one prediction per request, sorted by request id."""
    write_csv(predictions, path, PREDICTION_HEADER, ["request_id"])


def write_betweenness(scores: DataFrame, path: str) -> None:
    """Write one ``('u', 'v'), score`` line per edge, highest score first."""
    line = concat_ws(
        ", ",
        format_quoted_tuple(array("src", "dst")),
        format_plain_number("betweenness"),
    )
    write_lines(scores, path, line, [desc("betweenness"), "src", "dst"])


def with_line_numbers(membership: DataFrame) -> DataFrame:
    """Add a per-community ``line_no`` to ``vertex, community, size``, smallest community first."""
    communities = membership.filter("vertex = community").select("community", "size")
    numbered = with_row_number(communities, ["size", "community"], "line_no")
    return lookup(membership, numbered.drop("size"), "community")


def format_community_lines(numbered: DataFrame) -> DataFrame:
    """Return one ``line_no, size, line`` row per community, listing members as ``'u', 'v'``."""
    members = sort_array(collect_list("vertex"))
    return numbered.groupBy("line_no", "size").agg(
        format_quoted_list(members).alias("line")
    )


def write_communities(membership: DataFrame, path: str) -> DataFrame:
    """Write one ``'u', 'v', 'w'`` line per community and return the members with their ``line_no``.

    Each community is collected into a single row, so prefer table output for communities with
    many millions of members.
    """
    numbered = materialize(with_line_numbers(membership))
    write_lines(format_community_lines(numbered), path, "line", ["line_no"])
    return numbered


def format_itemset_entries(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return ``section, size, place, entry`` per itemset; ``place`` is its position in the line."""
    numbered = with_row_number(
        _union_sections(candidates, frequent),
        ["itemset"],
        "place",
        by=_ITEMSET_LINE_KEYS,
    )
    return numbered.select(
        *_ITEMSET_LINE_KEYS, "place", format_quoted_tuple("itemset").alias("entry")
    )


def write_itemset_report(candidates: DataFrame, frequent: DataFrame, path: str) -> None:
    """Write both report sections, with one line per itemset size, separated by blank lines."""
    prefix = (
        when(~col("opens_line"), ",")
        .when(col("size") > 1, "\n\n")
        .when(col("section") == CANDIDATES_TITLE, f"{CANDIDATES_TITLE}:\n")
        .otherwise(f"\n\n{FREQUENT_ITEMSETS_TITLE}:\n")
    )
    entries = _union_sections(candidates, frequent)
    chunks = concat_text_chunks(
        entries, format_quoted_tuple("itemset"), _ITEMSET_LINE_KEYS, ["itemset"], ","
    )
    write_fragments(
        chunks, path, concat(prefix, "text"), _ITEMSET_LINE_KEYS, ["chunk"], ")"
    )

    # An empty section has no row to prefix with its title, so write the title separately.
    if frequent.isEmpty():
        candidates_header = f"{CANDIDATES_TITLE}:" if candidates.isEmpty() else ""
        titles = f"{candidates_header}\n\n{FREQUENT_ITEMSETS_TITLE}:\n"
        write_small_file(frequent.sparkSession, f"{path}/part-end.txt", titles)


def _union_sections(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    return union_all(
        itemsets.select(lit(title).alias("section"), "size", "itemset")
        for title, itemsets in [
            (CANDIDATES_TITLE, candidates),
            (FREQUENT_ITEMSETS_TITLE, frequent),
        ]
    )
