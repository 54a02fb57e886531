"""Jobs for headerless delimited text files: weather, patents, students and grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.inputs import read_landing_lines
from millrace.operators.joins import many_to_many_join
from millrace.operators.ordering import top_rows
from millrace.plans.slices import asc, desc
from millrace.sources.delimited import Dialect, RecordFormat
from millrace.sources.tables import with_row_location_hash
from millrace.sources.text import materialize_as_text
from millrace.workspace import materialize, create_scratch_directory

WEATHER = RecordFormat(
    Dialect(null_words=()),
    {"year": "string", "month": "string", "day": "string", "temp": "bigint"},
)
PATENTS = RecordFormat(
    Dialect(null_words=()), {"patent_id": "bigint", "claims": "bigint"}
)
STUDENTS = RecordFormat(Dialect(), {"id": "bigint", "name": "string"})
GRADES = RecordFormat(Dialect(), {"id": "bigint", "grade": "string"})


def write_yearly_maxima(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the maximum temperature per year as tab-separated text and return the result."""
    maxima = WEATHER.records(lines).groupBy("year").agg(F.max("temp").alias("max_temp"))
    return materialize_as_text(maxima.sortWithinPartitions("year"), output_path)


def top_patents(lines: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` patents by claim count, keeping the highest count for duplicate IDs."""
    patents = (
        PATENTS.records(lines).groupBy("patent_id").agg(F.max("claims").alias("claims"))
    )
    return top_rows(patents, [desc("claims"), asc("patent_id")], k)


def write_graded_students(
    student_lines: DataFrame, grade_lines: DataFrame, output_path: str
) -> DataFrame:
    """Join students to grades on ``id``, write ``id,name,grade`` lines and return the rows."""
    students = materialize(STUDENTS.records(student_lines), "students")
    grades = materialize(GRADES.records(grade_lines), "grades")
    joined = many_to_many_join(
        with_row_location_hash(students), with_row_location_hash(grades), "id"
    )
    stored = materialize_as_text(joined.select("id", "name", "grade"), output_path, ",")
    return stored.replace("", None, ["name", "grade"])


def max_temperature_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature per year from the weather landing files."""
    output_path = f"{create_scratch_directory(spark, 'weather')}/maxima"
    return write_yearly_maxima(
        read_landing_lines(spark, data_dir, "weather"), output_path
    )


def top_patents_by_claims(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` patents by claim count from the patent landing files."""
    return top_patents(read_landing_lines(spark, data_dir, "patents"), k)


def student_grades_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the student and grade records from the landing files."""
    return write_graded_students(
        read_landing_lines(spark, data_dir, "students"),
        read_landing_lines(spark, data_dir, "grades"),
        f"{create_scratch_directory(spark, 'students')}/graded",
    )
