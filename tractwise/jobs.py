"""Registry of the jobs that can be run by name."""

from __future__ import annotations

from tractwise.plans.analysis.areas import (
    low_income_areas,
    population_grid,
    section_density,
)
from tractwise.plans.analysis.correlations import indicator_correlations
from tractwise.plans.analysis.income import (
    income_gap_fill,
    income_inequality,
    income_quintile_moves,
    section_income_ranks,
)
from tractwise.plans.analysis.places import (
    neighborhood_income,
    place_directory,
    population_income_rollup,
    section_profile,
)
from tractwise.plans.analysis.population import (
    census_age_raking,
    census_age_structure,
    census_population_change,
    foreign_segregation,
)
from tractwise.plans.analysis.prices import (
    real_house_prices,
    real_income,
    rent_income_gap,
)
from tractwise.plans.analysis.register import register_census_gap, register_median_age
from tractwise.plans.analysis.sketches import (
    approx_indicator_quantiles,
    approx_section_counts,
)
from tractwise.plans.datasets.atlas import (
    atlas_english_indicators,
    income_atlas,
    income_atlas_municipality,
)
from tractwise.plans.datasets.build import build_all_datasets
from tractwise.plans.datasets.census import census_upper_levels, population_census
from tractwise.plans.datasets.consumer_prices import consumer_price_index
from tractwise.plans.datasets.from_menus import atlas_from_menus, census_from_menus
from tractwise.plans.datasets.geography import (
    atlas_neighborhoods,
    neighborhood_table_publish,
    section_geography,
)
from tractwise.plans.datasets.house_prices import house_price_index
from tractwise.plans.datasets.register import register_custom_spec, register_harmonise
from tractwise.plans.datasets.rents import rental_price_index
from tractwise.plans.discovery.menus import (
    atlas_export_manifest,
    census_export_manifest,
    export_backlog,
    index_page_depths,
    page_links,
)
from tractwise.plans.discovery.portals import (
    catalog_changes,
    catalog_resources,
    portal_download_manifest,
    resource_backlog,
)
from tractwise.plans.loads.files import (
    census_files_load,
    electricity_use_load,
    section_indicators_load,
    section_living_conditions,
)
from tractwise.plans.loads.records import datastore_records
from tractwise.plans.maintenance.atlas import (
    atlas_as_of,
    atlas_publish_partitioned,
    atlas_revision_upsert,
    atlas_value_history,
)
from tractwise.plans.maintenance.census import census_add_edition
from tractwise.plans.maintenance.register import register_page_merge
from tractwise.plans.models.deprivation import section_deprivation_index
from tractwise.plans.models.income import income_estimate_model
from tractwise.plans.models.rents import rent_index_forecast
from tractwise.plans.models.typology import section_typology, similar_sections
from tractwise.plans.quality.atlas import (
    atlas_cell_conflicts,
    atlas_column_coverage,
    atlas_join_losses,
    atlas_sorted_values,
)
from tractwise.plans.quality.census import (
    census_column_drift,
    census_duplicate_cells,
    census_reconciliation,
)
from tractwise.plans.quality.coverage import section_source_coverage
from tractwise.plans.quality.files import export_file_check, numeric_cell_flags
from tractwise.plans.quality.prices import cpi_classes_by_position, cpi_rate_check
from tractwise.plans.quality.register import register_record_check
from tractwise.plans.steps.arranging import (
    census_locations,
    english_headed_atlas,
    english_headed_rents,
    first_edition_lines,
    indicator_place_keys,
    population_lines_by_level,
    regional_atlas_lines,
    rent_variation_lines,
    self_describing_rents,
)
from tractwise.plans.steps.cleaning import (
    atlas_line_figures,
    census_line_age_bands,
    census_line_counts,
    census_line_places,
    census_line_subgroups,
    numeric_unemployment_cells,
    register_record_age_groups,
    register_record_codes,
    register_record_counts,
    register_record_times,
    rent_line_places,
    rents_with_year_end_consumer_prices,
    rents_with_year_end_house_prices,
)
from tractwise.plans.steps.combining import (
    all_census_lines,
    community_populations_by_province,
    incomes_and_rents,
    incomes_with_households,
    positional_age_glossary,
    register_labels_in_use,
    section_populations_with_neighborhoods,
)
from tractwise.plans.steps.ordering import (
    census_menu_years,
    latest_page_fetches,
    links_below_menu_start,
    municipality_label_order,
    rents_in_order,
)
from tractwise.plans.steps.reading import (
    atlas_lines_per_province,
    catalog_history,
    census_download_links,
    fetched_register_counts,
    fetched_section_codes,
    json_geography_resources,
    outgoing_links,
    published_district_rents,
)
from tractwise.plans.steps.reshaping import (
    all_landed_registers,
    atlas_line_full_names,
    atlas_short_names,
    incomes_with_district_means,
    indicators_side_by_side,
    populations_with_district_sums,
    populations_with_totals,
    rents_by_year,
    single_rent_figures,
)
from tractwise.plans.steps.scanning import (
    export_column_kinds,
    export_header_profile,
    raw_census_files,
    raw_indicator_files,
    typed_indicator_files,
)
from tractwise.streaming.atlas import stream_atlas_income
from tractwise.streaming.files import stream_census_files
from tractwise.streaming.landings import stream_landing_windows
from tractwise.streaming.register import stream_register_totals
from tractwise.streaming.rents import stream_rent_means

JOB_GROUPS = {
    "datasets": [
        income_atlas,
        income_atlas_municipality,
        population_census,
        house_price_index,
        rental_price_index,
        consumer_price_index,
        register_harmonise,
        atlas_neighborhoods,
        build_all_datasets,
        section_geography,
        census_upper_levels,
        atlas_english_indicators,
        register_custom_spec,
        atlas_from_menus,
        census_from_menus,
        neighborhood_table_publish,
    ],
    "discovery": [
        page_links,
        atlas_export_manifest,
        census_export_manifest,
        catalog_resources,
        portal_download_manifest,
        export_backlog,
        resource_backlog,
        catalog_changes,
        index_page_depths,
    ],
    "loads": [
        datastore_records,
        census_files_load,
        section_indicators_load,
        electricity_use_load,
        section_living_conditions,
    ],
    "maintenance": [
        atlas_publish_partitioned,
        atlas_revision_upsert,
        atlas_value_history,
        census_add_edition,
        register_page_merge,
        atlas_as_of,
    ],
    "quality": [
        export_file_check,
        atlas_cell_conflicts,
        census_duplicate_cells,
        atlas_join_losses,
        atlas_column_coverage,
        census_column_drift,
        census_reconciliation,
        register_record_check,
        cpi_rate_check,
        section_source_coverage,
        cpi_classes_by_position,
        numeric_cell_flags,
        atlas_sorted_values,
    ],
    "analysis": [
        place_directory,
        section_profile,
        neighborhood_income,
        real_income,
        rent_income_gap,
        real_house_prices,
        population_income_rollup,
        census_age_structure,
        census_population_change,
        register_census_gap,
        register_median_age,
        income_inequality,
        foreign_segregation,
        section_income_ranks,
        income_quintile_moves,
        income_gap_fill,
        census_age_raking,
        low_income_areas,
        section_density,
        population_grid,
        indicator_correlations,
        approx_indicator_quantiles,
        approx_section_counts,
    ],
    "streaming": [
        stream_atlas_income,
        stream_rent_means,
        stream_register_totals,
        stream_landing_windows,
        stream_census_files,
    ],
    "models": [
        income_estimate_model,
        section_typology,
        similar_sections,
        section_deprivation_index,
        rent_index_forecast,
    ],
    "steps": [
        raw_census_files,
        raw_indicator_files,
        typed_indicator_files,
        export_header_profile,
        export_column_kinds,
        fetched_section_codes,
        catalog_history,
        fetched_register_counts,
        published_district_rents,
        atlas_lines_per_province,
        outgoing_links,
        census_download_links,
        rent_variation_lines,
        regional_atlas_lines,
        english_headed_rents,
        english_headed_atlas,
        self_describing_rents,
        census_locations,
        population_lines_by_level,
        first_edition_lines,
        json_geography_resources,
        indicator_place_keys,
        incomes_with_households,
        community_populations_by_province,
        section_populations_with_neighborhoods,
        register_labels_in_use,
        positional_age_glossary,
        single_rent_figures,
        populations_with_district_sums,
        incomes_with_district_means,
        populations_with_totals,
        municipality_label_order,
        indicators_side_by_side,
        rents_by_year,
        atlas_line_full_names,
        atlas_short_names,
        links_below_menu_start,
        census_menu_years,
        rents_in_order,
        latest_page_fetches,
        incomes_and_rents,
        all_census_lines,
        atlas_line_figures,
        census_line_counts,
        rent_line_places,
        census_line_places,
        numeric_unemployment_cells,
        census_line_subgroups,
        census_line_age_bands,
        rents_with_year_end_house_prices,
        rents_with_year_end_consumer_prices,
        register_record_codes,
        register_record_counts,
        register_record_times,
        register_record_age_groups,
        all_landed_registers,
    ],
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
