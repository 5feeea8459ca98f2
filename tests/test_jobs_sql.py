"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB.

Both sides read the smallest scale of the test tables: the Spark job through
its own parsers and plans, DuckDB through the SQL kept beside the job.
"""

import os

import pytest

from compare import duck, same_rows
from tessera.jobs import dumps, labeled, links, points, shapes, texts
from tessera.streaming import jobs as streaming

PAIRS = [
    (links.edge_parse, links.EDGES_SQL),
    (links.int_token_count, links.INT_TOKEN_COUNT_SQL),
    (links.pagerank_vanishing, links.PAGERANK_VANISHING_SQL),
    (links.pagerank_sticky, links.PAGERANK_STICKY_SQL),
    (links.top_ranked_pages, links.TOP_RANKED_PAGES_SQL),
    (links.cc_walk, links.CC_WALK_SQL),
    (links.cc_sticky, links.CC_STICKY_SQL),
    (links.cc_label_count, links.CC_LABEL_COUNT_SQL),
    (links.cc_sticky_label_count, links.CC_STICKY_LABEL_COUNT_SQL),
    (links.symmetrise_edges, links.SYMMETRISE_EDGES_SQL),
    (links.raw_links_components, links.RAW_LINKS_COMPONENTS_SQL),
    (links.out_degree, links.OUT_DEGREE_SQL),
    (links.in_degree, links.IN_DEGREE_SQL),
    (links.dangling_vertices, links.DANGLING_VERTICES_SQL),
    (links.source_only_vertices, links.SOURCE_ONLY_VERTICES_SQL),
    (links.graph_summary, links.GRAPH_SUMMARY_SQL),
    (links.dedupe_edges, links.DEDUPE_EDGES_SQL),
    (links.triangle_counts, links.TRIANGLE_COUNTS_SQL),
    (links.link_distance, links.LINK_DISTANCE_SQL),
    (links.adjacency_text, links.ADJACENCY_TEXT_SQL),
    (links.message_passing_max, links.MESSAGE_PASSING_MAX_SQL),
    (dumps.dump_project, dumps.DUMP_PROJECT_SQL),
    (dumps.arity_filter, dumps.ARITY_FILTER_SQL),
    (dumps.dump_to_adjacency, dumps.DUMP_TO_ADJACENCY_SQL),
    (dumps.dump_pagerank_vanishing, dumps.DUMP_PAGERANK_VANISHING_SQL),
    (dumps.dump_pagerank_sticky, dumps.DUMP_PAGERANK_STICKY_SQL),
    (labeled.labeled_point_parse, labeled.LABELED_POINT_PARSE_SQL),
    (labeled.labeled_class_counts, labeled.LABELED_CLASS_COUNTS_SQL),
    (labeled.logreg_gradient, labeled.LOGREG_GRADIENT_SQL),
    (labeled.logreg_weights, labeled.LOGREG_WEIGHTS_SQL),
    (labeled.logreg_predictions, labeled.LOGREG_PREDICTIONS_SQL),
    (labeled.logreg_training_accuracy, labeled.LOGREG_TRAINING_ACCURACY_SQL),
    (points.kmeans_assign, points.KMEANS_ASSIGN_SQL),
    (points.kmeans_cost, points.KMEANS_COST_SQL),
    (points.kmeans_round, points.KMEANS_ROUND_SQL),
    (points.dense_point_parse, points.DENSE_POINT_PARSE_SQL),
    (points.dense_point_stats, points.DENSE_POINT_STATS_SQL),
    (shapes.rect_parse, shapes.RECT_PARSE_SQL),
    (shapes.rect_overlap_pairs, shapes.RECT_OVERLAP_PAIRS_SQL),
    (shapes.rect_overlap_counts, shapes.RECT_OVERLAP_COUNTS_SQL),
    (shapes.rect_overlap_average, shapes.RECT_OVERLAP_AVERAGE_SQL),
    (shapes.result_counts, shapes.RESULT_COUNTS_SQL),
    (shapes.result_compare, shapes.RESULT_COMPARE_SQL),
    (shapes.result_matching_counts, shapes.RESULT_MATCHING_COUNTS_SQL),
    (shapes.result_value_diff, shapes.RESULT_VALUE_DIFF_SQL),
    (shapes.parse_quarantine_report, shapes.PARSE_QUARANTINE_REPORT_SQL),
    (texts.text_tokens, texts.TEXT_TOKENS_SQL),
    (texts.word_count, texts.WORD_COUNT_SQL),
    (texts.suffix_token_filter, texts.SUFFIX_TOKEN_FILTER_SQL),
    (texts.suffix_token_count, texts.SUFFIX_TOKEN_COUNT_SQL),
    (texts.contains_any_filter, texts.CONTAINS_ANY_FILTER_SQL),
    (texts.distinct_text_lines, texts.DISTINCT_TEXT_LINES_SQL),
    (texts.measure_parse, texts.MEASURE_PARSE_SQL),
    (texts.measure_threshold, texts.MEASURE_THRESHOLD_SQL),
    (texts.measure_totals, texts.MEASURE_TOTALS_SQL),
    (texts.text_word_weights, texts.TEXT_WORD_WEIGHTS_SQL),
    (texts.measure_outliers, texts.MEASURE_OUTLIERS_SQL),
    (streaming.streaming_word_count, texts.WORD_COUNT_SQL),
    (streaming.streaming_int_token_count, links.INT_TOKEN_COUNT_SQL),
    (streaming.streaming_edge_parse, links.EDGES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_sql(spark, data_root, job, sql):
    root = os.path.join(data_root, "sf0.001")
    df = job(spark, root)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    ok, msg = same_rows(got, want)
    assert ok, msg
