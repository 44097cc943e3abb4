"""Declared schemas of the landed API tables and a reader that enforces them.

Reading with a declared schema (never inference) keeps types stable as the
data grows and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDED_SCHEMAS: dict[str, str] = {
    "plan_documents": "plan_id bigint, snapshot_date date, fetched_at timestamp, http_status int, document string",
    "plan_courses": "id bigint, academic_plan_in_field_of_study string, wp_in_academic_plan string, page int, "
                    "update_ts timestamp",
    "plan_details": "id bigint, ap_isu_id bigint, on_check string, laboriousness int, "
                    "academic_plan_in_field_of_study string, fetched_at timestamp",
    "plan_descriptions": "id bigint, plan_type string, direction_id string, ns_id string, direction_code string, "
                         "direction_name string, edu_program_id string, edu_program_name string, faculty_id string, "
                         "faculty_name string, training_period string, university_partner string, up_country string, "
                         "lang string, military_department boolean, total_intensity string, ognp_id string, "
                         "ognp_name string, selection_year string, disciplines_blocks string, fetched_at timestamp",
    "unit_courses": "id bigint, title string, work_programs string",
    "course_markup": "id bigint, title string, discipline_code bigint, prerequisites string, outcomes string, "
                     "fetched_at timestamp",
    "assessment_tools": "id bigint, type string, name string, description string, check_point boolean, "
                        "deadline int, semester int, min decimal(18,4), max decimal(18,4), "
                        "descipline_sections string, evaluation_criteria string, wp_id bigint, page int, "
                        "fetched_at timestamp",
    "course_details": "id bigint, discipline_code string, title string, description string, structural_unit string, "
                      "prerequisites string, discipline_sections string, bibliographic_reference string, "
                      "outcomes string, certification_evaluation_tools string, expertise_status string",
    "course_editors": "wp_id bigint, editor_id bigint",
    "year_courses": "request_plan_id bigint, id bigint, ap_isu_id bigint, title string, work_programs string, "
                    "academic_year string, fetched_at timestamp",
    "online_courses": "id bigint, title string, institution string, discipline_code bigint",
    "levels": "id bigint, training_period string, level_name string",
}

LANDED_TABLES = tuple(LANDED_SCHEMAS)

#: Raw responses of the paged endpoints, before anything is landed from them.
LIST_RESPONSES = "response_id bigint, endpoint string, page int, http_status int, fetched_at timestamp, body string"


def landed_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(LANDED_SCHEMAS[name])


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table (``<folder>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Landed:
    """Lazy accessor for the landed tables of one folder: ``Landed(spark, dir).plan_courses``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in LANDED_SCHEMAS:
            raise AttributeError(name)
        return read_landed(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.folder, name)
