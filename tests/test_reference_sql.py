"""Each job against an independent DuckDB statement of its result, on three data sets
(the smallest scale, the next one, and a copy with nulls, repeats and repeated keys)."""

import os

import pytest

from tally.plans import (
    analysis,
    analysis_sql,
    audits,
    audits_sql,
    pipeline,
    pipeline_sql,
    reports,
    reports_sql,
    silver,
    silver_sql,
    star,
    star_sql,
)
from tests.compare import assert_same_rows, duckdb_over

CASES = {
    "fact_vote_party": (star.fact_vote_party, star_sql.FACT_VOTE_PARTY_SQL),
    "list_votes_through_csv": (pipeline.list_votes_through_csv, star_sql.FACT_VOTE_PARTY_SQL),
    "fact_vote_constituency": (star.fact_vote_constituency, star_sql.FACT_VOTE_CONSTITUENCY_SQL),
    "dim_province": (star.dim_province, star_sql.DIM_PROVINCE_SQL),
    "dim_constituency": (star.dim_constituency, star_sql.DIM_CONSTITUENCY_SQL),
    "dim_zone": (star.dim_zone, star_sql.DIM_ZONE_SQL),
    "dim_party": (star.dim_party, star_sql.DIM_PARTY_SQL),
    "dim_mp_candidate": (star.dim_mp_candidate, star_sql.DIM_MP_CANDIDATE_SQL),
    "dim_party_candidate": (star.dim_party_candidate, star_sql.DIM_PARTY_CANDIDATE_SQL),
    "silver_province": (silver.silver_province, silver_sql.SILVER_PROVINCE_SQL),
    "silver_constituency": (silver.silver_constituency, silver_sql.SILVER_CONSTITUENCY_SQL),
    "silver_mp_candidate": (silver.silver_mp_candidate, silver_sql.SILVER_MP_CANDIDATE_SQL),
    "silver_party": (silver.silver_party, silver_sql.SILVER_PARTY_SQL),
    "silver_party_candidate": (silver.silver_party_candidate, silver_sql.SILVER_PARTY_CANDIDATE_SQL),
    "silver_province_summary": (silver.silver_province_summary, silver_sql.SILVER_PROVINCE_SUMMARY_SQL),
    "silver_province_party_result": (silver.silver_province_party_result, silver_sql.SILVER_PROVINCE_PARTY_RESULT_SQL),
    "silver_district_candidates_result": (
        silver.silver_district_candidates_result,
        silver_sql.SILVER_DISTRICT_CANDIDATES_RESULT_SQL,
    ),
    "silver_district_party_result": (silver.silver_district_party_result, silver_sql.SILVER_DISTRICT_PARTY_RESULT_SQL),
    "list_ballot_wins": (reports.list_ballot_wins, reports_sql.LIST_BALLOT_WINS_SQL),
    "province_margin": (reports.province_margin, reports_sql.PROVINCE_MARGIN_SQL),
    "votes_per_seat": (reports.votes_per_seat, reports_sql.VOTES_PER_SEAT_SQL),
    "lowest_winning_votes": (reports.lowest_winning_votes, reports_sql.LOWEST_WINNING_VOTES_SQL),
    "split_ticket_gap": (reports.split_ticket_gap, reports_sql.SPLIT_TICKET_GAP_SQL),
    "province_dominance": (reports.province_dominance, reports_sql.PROVINCE_DOMINANCE_SQL),
    "total_voter": (reports.total_voter, reports_sql.TOTAL_VOTER_SQL),
    "top_party_constituency": (reports.top_party_constituency, reports_sql.TOP_PARTY_CONSTITUENCY_SQL),
    "apportion_largest_remainder": (reports.apportion_largest_remainder, reports_sql.APPORTION_LARGEST_REMAINDER_SQL),
    "total_seats": (reports.total_seats, reports_sql.TOTAL_SEATS_SQL),
    "view_bar_party_seat": (reports.view_bar_party_seat, reports_sql.VIEW_BAR_PARTY_SEAT_SQL),
    "v_kpi_top_party_seat": (reports.v_kpi_top_party_seat, reports_sql.V_KPI_TOP_PARTY_SEAT_SQL),
    "v_heatmap_province_party": (reports.v_heatmap_province_party, reports_sql.V_HEATMAP_PROVINCE_PARTY_SQL),
    "v_scatter_competition": (reports.v_scatter_competition, reports_sql.V_SCATTER_COMPETITION_SQL),
    "v_map_winner_constituency": (reports.v_map_winner_constituency, reports_sql.V_MAP_WINNER_CONSTITUENCY_SQL),
    "v_map_winner_party": (reports.v_map_winner_party, reports_sql.V_MAP_WINNER_PARTY_SQL),
    "province_party_current": (reports.province_party_current, reports_sql.PROVINCE_PARTY_CURRENT_SQL),
}

DATASETS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, root):
    folder = os.path.join(root, request.param)
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), con, sql)

ANALYSIS_CASES = {
    "party_scorecard": (analysis.party_scorecard, analysis_sql.PARTY_SCORECARD_SQL),
    "constituency_winners": (analysis.constituency_winners, analysis_sql.CONSTITUENCY_WINNERS_SQL),
    "elected_list_members": (analysis.elected_list_members, analysis_sql.ELECTED_LIST_MEMBERS_SQL),
    "close_races": (analysis.close_races, analysis_sql.CLOSE_RACES_SQL),
    "candidate_leaderboard": (analysis.candidate_leaderboard, analysis_sql.CANDIDATE_LEADERBOARD_SQL),
    "province_turnout": (analysis.province_turnout, analysis_sql.PROVINCE_TURNOUT_SQL),
    "ticket_splitting_index": (analysis.ticket_splitting_index, analysis_sql.TICKET_SPLITTING_INDEX_SQL),
    "effective_number_of_parties": (analysis.effective_number_of_parties, analysis_sql.EFFECTIVE_NUMBER_OF_PARTIES_SQL),
    "disproportionality_index": (analysis.disproportionality_index, analysis_sql.DISPROPORTIONALITY_INDEX_SQL),
    "party_strongholds": (analysis.party_strongholds, analysis_sql.PARTY_STRONGHOLDS_SQL),
    "ballot_vote_comparison": (analysis.ballot_vote_comparison, analysis_sql.BALLOT_VOTE_COMPARISON_SQL),
}


@pytest.mark.parametrize("name", sorted(ANALYSIS_CASES))
def test_analysis_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    job, sql = ANALYSIS_CASES[name]
    assert_same_rows(job(spark, folder), con, sql)

AUDIT_CASES = {
    "late_report_quarantine": (audits.late_report_quarantine, audits_sql.LATE_REPORT_QUARANTINE_SQL),
    "vote_regression_audit": (audits.vote_regression_audit, audits_sql.VOTE_REGRESSION_AUDIT_SQL),
    "lead_changes": (audits.lead_changes, audits_sql.LEAD_CHANGES_SQL),
    "reporting_completeness": (audits.reporting_completeness, audits_sql.REPORTING_COMPLETENESS_SQL),
    "stored_rank_check": (audits.stored_rank_check, audits_sql.STORED_RANK_CHECK_SQL),
    "stored_percent_check": (audits.stored_percent_check, audits_sql.STORED_PERCENT_CHECK_SQL),
    "turnout_reconciliation": (audits.turnout_reconciliation, audits_sql.TURNOUT_RECONCILIATION_SQL),
    "registered_overrun_check": (audits.registered_overrun_check, audits_sql.REGISTERED_OVERRUN_CHECK_SQL),
    "list_number_gaps": (audits.list_number_gaps, audits_sql.LIST_NUMBER_GAPS_SQL),
    "bad_party_id_quarantine": (audits.bad_party_id_quarantine, audits_sql.BAD_PARTY_ID_QUARANTINE_SQL),
    "duplicate_feed_rows": (audits.duplicate_feed_rows, audits_sql.DUPLICATE_FEED_ROWS_SQL),
    "national_list_reconciliation": (audits.national_list_reconciliation, audits_sql.NATIONAL_LIST_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("name", sorted(AUDIT_CASES))
def test_audit_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    job, sql = AUDIT_CASES[name]
    assert_same_rows(job(spark, folder), con, sql)

CHECK_CASES = {
    "check_not_null": (pipeline.check_not_null, pipeline_sql.CHECK_NOT_NULL_SQL),
    "check_unique": (pipeline.check_unique, pipeline_sql.CHECK_UNIQUE_SQL),
    "check_foreign_key": (pipeline.check_foreign_key, pipeline_sql.CHECK_FOREIGN_KEY_SQL),
    "check_column_types": (pipeline.check_column_types, pipeline_sql.CHECK_COLUMN_TYPES_SQL),
}


@pytest.mark.parametrize("name", sorted(CHECK_CASES))
def test_check_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    job, sql = CHECK_CASES[name]
    assert_same_rows(job(spark, folder), con, sql)

DOCUMENT_CASES = {
    "silver_party_vote_summary": (silver.silver_party_vote_summary, silver_sql.SILVER_PARTY_VOTE_SUMMARY_SQL),
    "silver_candidate_votes_detail": (silver.silver_candidate_votes_detail, silver_sql.SILVER_CANDIDATE_VOTES_DETAIL_SQL),
    "latest_national_party_totals": (audits.latest_national_party_totals, audits_sql.LATEST_NATIONAL_PARTY_TOTALS_SQL),
    "document_validity_counts": (audits.document_validity, audits_sql.DOCUMENT_VALIDITY_COUNTS_SQL),
    "bronze_land_documents": (pipeline.bronze_land_documents, pipeline_sql.BRONZE_LAND_DOCUMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(DOCUMENT_CASES))
def test_documents_match_reference_sql(spark, dataset, name):
    folder, con = dataset
    job, sql = DOCUMENT_CASES[name]
    assert_same_rows(job(spark, folder), con, sql)
