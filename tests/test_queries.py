"""Check every built-in query against its reference SQL or property checks on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import laws
from tests.support import assert_same_rows, arrow_to_tuples
from triplescape.plans import (
    curation,
    drawing,
    entities,
    layout,
    learning,
    loading,
    ranking,
    releases,
    streams,
)

REFERENCE_SQL = {
    loading.parse_triples: loading.TRIPLES_SQL,
    loading.validate_triple_files: loading.FILE_REPORT_SQL,
    loading.filter_triples: loading.KEPT_TRIPLES_SQL,
    loading.distinct_triples: loading.DISTINCT_TRIPLES_SQL,
    loading.entity_dictionary: loading.ENTITY_DICTIONARY_SQL,
    loading.predicate_dictionary: loading.PREDICATE_DICTIONARY_SQL,
    loading.encode_triples: loading.ENCODED_LINES_SQL,
    loading.export_triple_files: loading.EXPORTED_LINES_SQL,
    loading.tables_to_triples: loading.TRADE_TRIPLES_SQL,
    curation.count_predicates_job: curation.PREDICATE_COUNTS_SQL,
    curation.catalog_upsert: curation.MERGED_CATALOG_SQL,
    curation.catalog_audit: curation.CATALOG_AUDIT_SQL,
    curation.canvas_plan: curation.CANVAS_PLAN_SQL,
    curation.predicate_profile: curation.PREDICATE_PROFILE_SQL,
    curation.predicate_drop_impact: curation.DROP_IMPACT_SQL,
    curation.predicate_top_objects: curation.TOP_OBJECTS_SQL,
    curation.redundant_predicates: curation.REDUNDANT_PREDICATES_SQL,
    entities.entity_name_variants: entities.NAME_VARIANTS_SQL,
    entities.similar_entities: entities.SIMILAR_ENTITIES_SQL,
    entities.merge_entities_job: entities.MERGED_TRIPLES_SQL,
    entities.approx_hub_entities: entities.HUB_ENTITIES_SQL,
    entities.dataset_overlap: entities.DATASET_OVERLAP_SQL,
    entities.class_summary_graph: entities.CLASS_SUMMARY_SQL,
    entities.hierarchy_closure: entities.HIERARCHY_CLOSURE_SQL,
    entities.entity_cards: entities.ENTITY_CARDS_SQL,
    releases.apply_changes: releases.NEXT_RELEASE_SQL,
    releases.release_diff: releases.RELEASE_DIFF_SQL,
    ranking.pagerank: ranking.PAGERANK_SQL,
    ranking.pagerank_resume: ranking.SAVED_AND_FINAL_RANKS_SQL,
    ranking.personalized_pagerank: ranking.PERSONALIZED_PAGERANK_SQL,
    ranking.node_sizes: ranking.NODE_SIZES_SQL,
    ranking.rank_shift_by_curation: ranking.RANK_SHIFT_SQL,
    layout.layout_job_canvases: layout.NEW_CANVASES_SQL,
    layout.force_layout: layout.EXCERPT_LAYOUT_SQL,
    layout.force_layout_resume: layout.EXCERPT_LAYOUT_HISTORY_SQL,
    layout.cutoff_layout: layout.CUTOFF_LAYOUT_SQL,
    layout.repulsion_forces: layout.REPULSION_SQL,
    layout.attraction_forces: layout.ATTRACTION_SQL,
    layout.net_forces: layout.NET_FORCES_SQL,
    layout.place_new_vertices: layout.NEIGHBOUR_PLACEMENT_SQL,
    drawing.publish_spatial_edges: drawing.SPATIAL_EDGES_SQL,
    drawing.overview_subgraph: drawing.OVERVIEW_SQL,
    drawing.drawn_vertices: drawing.NODE_LIST_SQL,
    drawing.viewport_edges: drawing.VIEWPORT_SQL,
    drawing.edge_tiles: drawing.EDGES_PER_TILE_SQL,
    drawing.density_pyramid: drawing.DENSITY_SQL,
    drawing.label_zoom_levels: drawing.LABEL_ZOOMS_SQL,
    drawing.tile_flows: drawing.TILE_FLOWS_SQL,
    drawing.node_overlaps: drawing.OVERLAPS_SQL,
    drawing.nearest_vertices: drawing.NEAREST_VERTICES_SQL,
    drawing.drawing_audit: drawing.DAMAGE_REPORT_SQL,
    drawing.layout_drift: drawing.DRIFT_SQL,
    drawing.drawing_tightness: drawing.TIGHTNESS_SQL,
    drawing.edge_length_stats: drawing.EDGE_LENGTHS_SQL,
    streams.stream_predicate_counts: curation.PREDICATE_COUNTS_SQL,
    streams.stream_curated_triples: loading.KEPT_TRIPLES_SQL,
    streams.stream_change_windows: streams.HOURLY_CHANGES_SQL,
    streams.stream_triple_state: streams.TRIPLE_STATES_SQL,
    streams.stream_stale_tiles: streams.STALE_TILES_SQL,
}

PROPERTY_CHECKS = {
    curation.preview_sample: laws.preview_sample,
    curation.approx_entity_counts: laws.approx_entity_counts,
    releases.extend_dictionary: laws.extend_dictionary,
    ranking.pagerank_warm_start: laws.pagerank_warm_start,
    layout.layout_job: laws.layout_job,
    layout.layout_refresh_job: laws.layout_refresh_job,
    layout.layout_given_canvas: laws.layout_given_canvas,
    layout.multilevel_layout: laws.multilevel_layout,
    layout.random_start_positions: laws.random_start_positions,
    layout.approx_repulsion: laws.approx_repulsion,
    layout.remove_overlaps: laws.remove_overlaps,
    layout.full_length_layout: laws.full_length_layout,
    drawing.republish_dataset: laws.republish_dataset,
    drawing.render_drawings: laws.render_drawings,
    drawing.name_search_index: laws.name_search_index,
    drawing.labelled_edge_geometry: laws.labelled_edge_geometry,
    drawing.edge_bundling: laws.edge_bundling,
    drawing.approx_edge_crossings: laws.approx_edge_crossings,
    learning.suggest_keep_flags: laws.suggest_keep_flags,
    learning.predict_entity_class: laws.predict_entity_class,
    learning.suggest_links: laws.suggest_links,
    learning.vertex_embeddings: laws.vertex_embeddings,
    streams.stream_entity_ids: laws.stream_entity_ids,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases. Small queries mostly wait, so run them concurrently, one session each."""

    def run_query(query, folder):
        return query(spark.newSession(), folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["data"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["data"]).folder
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def check_query_result(query, result, tables):
    tables.register("result", result)
    if query in PROPERTY_CHECKS:
        PROPERTY_CHECKS[query](tables)
    else:
        expected = tables.arrow(REFERENCE_SQL[query])
        assert result.column_names == expected.column_names
        assert_same_rows(arrow_to_tuples(result), arrow_to_tuples(expected))


@pytest.mark.parametrize(
    "query", [*REFERENCE_SQL, *PROPERTY_CHECKS], ids=lambda query: query.__name__
)
@pytest.mark.parametrize("data", ["sample_tables", "odd_tables", "empty_tables"])
def test_query(query, data, results, request):
    check_query_result(
        query, results[query, data].result(), request.getfixturevalue(data)
    )
