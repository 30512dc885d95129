"""Link analysis reports over the ``links`` table of crawled hyperlinks.

Repeated and re-crawled rows are one edge; self-loops are edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.operators.graph import HITS, PageRank, adjacency, distinct_edges, first_contributions, scores_by_kind
from sparkmine.session import materialize
from sparkmine.sources.sinks import write_rank_sentences, write_scores
from sparkmine.sources.tables import table

PAGERANK_ROUNDS = 5
HITS_ROUNDS = 5
TOP_PAGES = 100


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(distinct_edges(table(spark, data_dir, "links")))


def link_out_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, neighbors, degree) over distinct out-links."""
    return adjacency(link_edges(spark, data_dir), "out")


def link_in_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, neighbors, degree) over distinct in-links."""
    return adjacency(link_edges(spark, data_dir), "in")


def pagerank_first_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, contribution) of PageRank's first round."""
    return first_contributions(link_edges(spark, data_dir))


def pagerank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, score) after five rounds of unnormalized damped PageRank."""
    return PageRank(link_edges(spark, data_dir)).run(PAGERANK_ROUNDS)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, score) at the fixed point of the same iteration."""
    return PageRank(link_edges(spark, data_dir)).converge()


def top_scores(scores: DataFrame, k: int) -> DataFrame:
    """(place, node, score) for the k highest scores, ties to the smaller node."""
    top = scores.orderBy(F.desc("score"), "node").limit(k)
    order = Window.orderBy(F.desc("score"), "node")
    return top.select(F.row_number().over(order).cast("int").alias("place"), "node", "score")


def pagerank_top_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(place, node, score) of the hundred best pages after five rounds."""
    return top_scores(pagerank_scores(spark, data_dir), TOP_PAGES)


def hits_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, kind, score) after five HITS rounds."""
    hubs, auths = HITS(link_edges(spark, data_dir)).run(HITS_ROUNDS)
    return scores_by_kind(hubs, auths)


def hits_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, kind, score) at the limit of the HITS iteration."""
    hubs, auths = HITS(link_edges(spark, data_dir)).converge()
    return scores_by_kind(hubs, auths)


def run_pagerank(spark: SparkSession, edges_path: str, iterations: int, out_dir: str) -> DataFrame:
    """Command-line job: edge text file in, one rank sentence per ranked node out.

    Node ids are any text without white space, such as addresses of pages.
    """
    from sparkmine.sources.text import read_edges

    ranks = PageRank(materialize(distinct_edges(read_edges(spark, edges_path, "string")))).run(iterations)
    write_rank_sentences(ranks, out_dir)
    return ranks


def run_hits(spark: SparkSession, edges_path: str, iterations: int, out_dir: str) -> DataFrame:
    """Command-line job: hubs and authorities as two files of ``node,score`` lines."""
    from sparkmine.sources.text import read_edges

    hubs, auths = HITS(materialize(distinct_edges(read_edges(spark, edges_path)))).run(iterations)
    write_scores(hubs, f"{out_dir}/hubs")
    write_scores(auths, f"{out_dir}/authorities")
    return scores_by_kind(hubs, auths)


# DuckDB SQL stating the result of the link reports, over the table links. The tests compare each report with it.
LINK_EDGES_CTE = """e AS (SELECT DISTINCT src, dst FROM links),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)"""

LINK_OUT_ADJACENCY_SQL = f"""WITH {LINK_EDGES_CTE}
SELECT src AS node, list_sort(list(dst)) AS neighbors, count(*) AS degree FROM e GROUP BY src"""

LINK_IN_ADJACENCY_SQL = f"""WITH {LINK_EDGES_CTE}
SELECT dst AS node, list_sort(list(src)) AS neighbors, count(*) AS degree FROM e GROUP BY dst"""

PAGERANK_FIRST_CONTRIBUTIONS_SQL = f"""WITH {LINK_EDGES_CTE}
SELECT src, dst, 1.0::DOUBLE / d AS contribution FROM e JOIN deg USING (src)"""


def _pagerank_cte(rounds: int) -> str:
    parts = [LINK_EDGES_CTE, "r0 AS (SELECT src AS node, 1.0::DOUBLE AS score FROM deg)"]
    for t in range(1, rounds + 1):
        parts.append(
            f"r{t} AS (SELECT e.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.score / deg.d) AS score "
            f"FROM e JOIN deg USING (src) JOIN r{t - 1} r ON r.node = e.src GROUP BY e.dst)"
        )
    return ",\n".join(parts)


PAGERANK_SCORES_SQL = f"WITH {_pagerank_cte(PAGERANK_ROUNDS)} SELECT node, score FROM r{PAGERANK_ROUNDS}"

PAGERANK_TOP_NODES_SQL = f"""WITH {_pagerank_cte(PAGERANK_ROUNDS)}
SELECT CAST(row_number() OVER (ORDER BY score DESC, node) AS INTEGER) AS place, node, score
FROM r{PAGERANK_ROUNDS} ORDER BY score DESC, node LIMIT {TOP_PAGES}"""


def _hits_cte(rounds: int) -> str:
    parts = [LINK_EDGES_CTE, "h0 AS (SELECT src AS node, 1.0::DOUBLE AS score FROM deg)"]
    for t in range(1, rounds + 1):
        parts.append(
            f"a{t}s AS (SELECT e.dst AS node, sum(h.score) AS s FROM e JOIN h{t - 1} h ON h.node = e.src GROUP BY e.dst)"
        )
        parts.append(f"a{t} AS (SELECT node, s / max(s) OVER () AS score FROM a{t}s)")
        parts.append(
            f"h{t}s AS (SELECT e.src AS node, sum(a.score) AS s FROM e JOIN a{t} a ON a.node = e.dst GROUP BY e.src)"
        )
        parts.append(f"h{t} AS (SELECT node, s / max(s) OVER () AS score FROM h{t}s)")
    return ",\n".join(parts)


HITS_SCORES_SQL = f"""WITH {_hits_cte(HITS_ROUNDS)}
SELECT node, 'hub' AS kind, score FROM h{HITS_ROUNDS}
UNION ALL SELECT node, 'authority', score FROM a{HITS_ROUNDS}"""
