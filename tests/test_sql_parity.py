"""Each query against its SQL statement, run by DuckDB over the same sample tables."""

import os

import pytest

from tallyspark.plans import broadcast, fleet, fractions, shows, text, weather
from tests.oracle import assert_same_rows

CASES = [
    (broadcast.commercial_ratio_report, broadcast.COMMERCIAL_RATIO_SQL),
    (broadcast.weighted_commercial_ratio, broadcast.WEIGHTED_COMMERCIAL_RATIO_SQL),
    (broadcast.commercial_ratio_histogram, broadcast.COMMERCIAL_RATIO_HISTOGRAM_SQL),
    (broadcast.commercial_ratio_zero_filled, broadcast.COMMERCIAL_RATIO_ZERO_FILLED_SQL),
    (broadcast.commercial_ratio_with_owner, broadcast.COMMERCIAL_RATIO_WITH_OWNER_SQL),
    (broadcast.airtime_by_program_class, broadcast.AIRTIME_BY_PROGRAM_CLASS_SQL),
    (broadcast.broadcast_duration_seconds, broadcast.BROADCAST_DURATION_SECONDS_SQL),
    (broadcast.logs_without_primary_channel, broadcast.LOGS_WITHOUT_PRIMARY_CHANNEL_SQL),
    (broadcast.category_usage_full, broadcast.CATEGORY_USAGE_FULL_SQL),
    (broadcast.channel_day_airtime_grid, broadcast.CHANNEL_DAY_AIRTIME_GRID_SQL),
    (broadcast.longest_segments, broadcast.LONGEST_SEGMENTS_SQL),
    (broadcast.program_title_frequency, broadcast.PROGRAM_TITLE_FREQUENCY_SQL),
    (broadcast.undertaking_call_sign_lists, broadcast.UNDERTAKING_CALL_SIGN_LISTS_SQL),
    (broadcast.channels_with_logs, broadcast.CHANNELS_WITH_LOGS_SQL),
    (broadcast.undertaking_channel_groups, broadcast.UNDERTAKING_CHANNEL_GROUPS_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.rare_words, text.RARE_WORDS_SQL),
    (text.filtered_word_counts, text.FILTERED_WORD_COUNTS_SQL),
    (text.top_initials, text.TOP_INITIALS_SQL),
    (text.initials_by_class, text.INITIALS_BY_CLASS_SQL),
    (text.words_per_book, text.WORDS_PER_BOOK_SQL),
    (text.line_tokens, text.LINE_TOKENS_SQL),
    (text.book_line_profile, text.BOOK_LINE_PROFILE_SQL),
    (text.approx_distinct_words_per_book, text.DISTINCT_WORDS_PER_BOOK_SQL),
    (fleet.approx_drives_per_model, fleet.APPROX_DRIVES_PER_MODEL_SQL),
    (fleet.drive_reliability_summary, fleet.RELIABILITY_SUMMARY_SQL),
    (fleet.most_reliable_drives, fleet.MOST_RELIABLE_DRIVES_SQL),
    (fleet.reliable_drives_for_capacities, fleet.RELIABLE_DRIVES_FOR_CAPACITIES_SQL),
    (fleet.model_failure_rate, fleet.MODEL_FAILURE_RATE_SQL),
    (fleet.model_capacity_failure_rate, fleet.MODEL_CAPACITY_FAILURE_RATE_SQL),
    (fleet.drive_capacity_range, fleet.DRIVE_CAPACITY_RANGE_SQL),
    (fleet.mean_age_at_failure, fleet.MEAN_AGE_AT_FAILURE_SQL),
    (fleet.fleet_capacity_first_day, fleet.FLEET_CAPACITY_FIRST_DAY_SQL),
    (fleet.drive_days_dedup, fleet.DRIVE_DAYS_DEDUP_SQL),
    (fleet.drive_smart_deltas, fleet.DRIVE_SMART_DELTAS_SQL),
    (fleet.drive_lifecycle, fleet.DRIVE_LIFECYCLE_SQL),
    (fleet.daily_fleet_status, fleet.DAILY_FLEET_STATUS_SQL),
    (fleet.drive_days_profile, fleet.DRIVE_DAYS_PROFILE_SQL),
    (fleet.drive_days_by_quarter_union, fleet.DRIVE_DAYS_BY_QUARTER_UNION_SQL),
    (weather.yearly_coldest_readings, weather.YEARLY_COLDEST_READINGS_SQL),
    (weather.yearly_warmest_readings, weather.YEARLY_WARMEST_READINGS_SQL),
    (weather.station_highest_yearly_average, weather.STATION_HIGHEST_YEARLY_AVERAGE_SQL),
    (weather.readings_with_year_average, weather.READINGS_WITH_YEAR_AVERAGE_SQL),
    (weather.reading_gap_to_previous, weather.READING_GAP_TO_PREVIOUS_SQL),
    (weather.readings_rank_measures, weather.READINGS_RANK_MEASURES_SQL),
    (weather.station_temperature_sequence, weather.STATION_TEMPERATURE_SEQUENCE_SQL),
    (weather.temperature_conversion, weather.TEMPERATURE_CONVERSION_SQL),
    (weather.station_median_temperature, weather.STATION_MEDIAN_TEMPERATURE_SQL),
    (weather.station_centered_temperatures, weather.STATION_CENTERED_TEMPERATURES_SQL),
    (weather.station_monthly_stats, weather.STATION_MONTHLY_STATS_SQL),
    (weather.weather_gap_report, weather.WEATHER_GAP_REPORT_SQL),
    (fractions.fraction_reduce, fractions.FRACTION_REDUCE_SQL),
    (fractions.fraction_to_double, fractions.FRACTION_TO_DOUBLE_SQL),
    (fractions.fraction_validity_report, fractions.FRACTION_VALIDITY_REPORT_SQL),
    (shows.longest_tenure_show, shows.LONGEST_TENURE_SHOW_SQL),
    (shows.show_episodes_flat, shows.SHOW_EPISODES_FLAT_SQL),
    (shows.episode_airdate_name_pairs, shows.EPISODE_AIRDATE_NAME_PAIRS_SQL),
    (shows.shows_flat_network, shows.SHOWS_FLAT_NETWORK_SQL),
    (shows.network_show_summary, shows.NETWORK_SHOW_SUMMARY_SQL),
    (shows.episode_positions, shows.EPISODE_POSITIONS_SQL),
    (shows.show_schedule_days, shows.SHOW_SCHEDULE_DAYS_SQL),
    (shows.show_language_counts, shows.SHOW_LANGUAGE_COUNTS_SQL),
    (broadcast.category_airtime_by_channel, broadcast.CATEGORY_AIRTIME_BY_CHANNEL_SQL),
    (weather.station_freezing_streaks, weather.STATION_FREEZING_STREAKS_SQL),
    (text.top_word_pairs_per_book, text.TOP_WORD_PAIRS_PER_BOOK_SQL),
    (fleet.drive_failures_by_age_band, fleet.DRIVE_FAILURES_BY_AGE_BAND_SQL),
    (broadcast.primetime_commercial_ratio, broadcast.PRIMETIME_COMMERCIAL_RATIO_SQL),
    (fleet.reallocation_jumps, fleet.REALLOCATION_JUMPS_SQL),
    (shows.episode_air_gaps, shows.EPISODE_AIR_GAPS_SQL),
    (broadcast.channel_daypart_profile, broadcast.CHANNEL_DAYPART_PROFILE_SQL),
    (weather.station_missing_days, weather.STATION_MISSING_DAYS_SQL),
    (broadcast.broadcast_logs_profile, broadcast.BROADCAST_LOGS_PROFILE_SQL),
    (fleet.drive_temperature_trends, fleet.DRIVE_TEMPERATURE_TRENDS_SQL),
    (fleet.drive_survival_by_model, fleet.DRIVE_SURVIVAL_BY_MODEL_SQL),
    (broadcast.commercial_breaks, broadcast.COMMERCIAL_BREAKS_SQL),
    (text.distinctive_words_per_book, text.DISTINCTIVE_WORDS_PER_BOOK_SQL),
    (fleet.failure_warning_signs, fleet.FAILURE_WARNING_SIGNS_SQL),
    (weather.station_daily_series, weather.STATION_DAILY_SERIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, sf, query, sql):
    tables = os.path.join(data_root, sf)
    assert_same_rows(query(spark, tables), tables, sql)
