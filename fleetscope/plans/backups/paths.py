"""Standard backup paths and file striping across backup and mirror directories."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.lists import length
from fleetscope.functions.logic import first_matching_condition
from fleetscope.functions.names import UNSAFE_IN_FILE_NAMES, sanitize_file_name
from fleetscope.functions.numbers import int_div
from fleetscope.functions.templates import (
    strip_placeholders,
    render,
    extract_placeholders,
)
from fleetscope.functions.times import utc_text
from fleetscope.operators.ordered import Groups
from fleetscope.plans.backups.history import DIFFERENTIAL, FULL, LOG, is_backup_type
from fleetscope.plans.maintenance.databases import candidates
from fleetscope.sources.store import publish
from fleetscope.sources.tables import DATABASE_KEY, load
from fleetscope.validation import require

# Backup device limits: path length and number of files.
MAX_PATH_LENGTH = 259
MAX_FILES = 64

_MIN_NAME_LENGTH = 20
_ELLIPSIS = "..."

# Placeholders for the database name and file number, which are substituted last so the template
# is rendered only once per backup. Control characters are safe because paths cannot contain them.
_DATABASE_PLACEHOLDER = "\x01"
_DIGIT_PLACEHOLDER = "\x02"

# Position and length of each timestamp component in ``yyyy-MM-dd HH:mm:ss``.
_TIME_TOKENS = {
    "year": (1, 4),
    "month": (6, 2),
    "day": (9, 2),
    "hour": (12, 2),
    "minute": (15, 2),
    "second": (18, 2),
}
_NAME_TOKENS = (
    "owner",
    "server",
    "instance",
    "cluster",
    "group",
    "database",
    "major_version",
)
DIRECTORY_TOKENS = frozenset({*_NAME_TOKENS, *_TIME_TOKENS, "type", "copy_only"})
FILE_TOKENS = DIRECTORY_TOKENS | {"file_number", "extension"}


@dataclass(frozen=True)
class PathTemplates:
    """Templates for backup directory and file names.

    ``{owner}`` is ``cluster$group`` for a replicated database, so that all replicas write to the
    same location, and ``server$instance`` otherwise. A token that does not apply, such as
    ``{copy_only}`` or the ``{file_number}`` of a single file, is omitted along with its separator.
    ``/`` separates folders, and becomes a backslash unless the base directory starts with ``/``.
    """

    directory: str = "{owner}/{database}/{type}_{copy_only}"
    file_name: str = (
        "{owner}_{database}_{type}_{copy_only}"
        "_{year}{month}{day}_{hour}{minute}{second}_{file_number}.{extension}"
    )
    data_extension: str = "bak"
    log_extension: str = "trn"

    def __post_init__(self) -> None:
        unknown_tokens = extract_placeholders(self.directory) - DIRECTORY_TOKENS
        unknown_tokens |= extract_placeholders(self.file_name) - FILE_TOKENS
        literal_text = strip_placeholders(self.directory).replace(
            "/", ""
        ) + strip_placeholders(self.file_name)
        literal_text += self.data_extension + self.log_extension
        unsafe_chars = set(literal_text) & {*UNSAFE_IN_FILE_NAMES, "{", "}"}
        require(
            {
                f"unknown tokens in path templates: {', '.join(sorted(unknown_tokens))}": not unknown_tokens,
                f"path templates must not hold {' '.join(sorted(unsafe_chars))}": not unsafe_chars,
                "file_name must end in .{extension}": self.file_name.endswith(
                    ".{extension}"
                ),
                "extensions must not be empty": self.data_extension
                and self.log_extension,
            }
        )


def get_server_layouts(servers: DataFrame) -> DataFrame:
    """Return each server's names, directories, ``n_files`` per backup and ``stripe_problem``."""
    n_files = F.col("n_files")
    n_dirs = length("backup_dirs")
    n_mirrors = length("mirror_dirs")
    stripe_problem = first_matching_condition(
        {
            "no backup directory": n_dirs == 0,
            f"number of files is not from 1 to {MAX_FILES}": ~n_files.between(
                1, MAX_FILES
            ),
            "files do not divide evenly among directories": F.try_mod(n_files, n_dirs)
            != 0,
            "mirrors do not match directories": (n_mirrors > 0) & (n_mirrors != n_dirs),
        }
    )
    return servers.select(
        "instance_id",
        "full_name",
        "cluster_name",
        "major_version",
        "backup_dirs",
        "mirror_dirs",
        F.coalesce("backup_files", n_dirs).alias("n_files"),
    ).withColumn("stripe_problem", stripe_problem)


def stripe_directory(directories: Column, file_number: Column) -> Column:
    """Return a file's directory, assigning each directory a contiguous range of the ``n_files``."""
    index = int_div((file_number - 1) * F.array_size(directories), F.col("n_files"))
    return F.get(directories, index.cast("int"))


def name_tokens() -> Column:
    """Build a struct of database-level template tokens from the catalog row and server layout."""
    server = F.col("full_name")
    group = F.col("group_name")
    server_instance = F.replace(server, F.lit("\\"), F.lit("$"))
    token_values = {
        "owner": F.when(group.isNull(), server_instance).otherwise(
            F.concat_ws("$", "cluster_name", group)
        ),
        "server": F.substring_index(server, "\\", 1),
        "instance": F.when(server.contains("\\"), F.substring_index(server, "\\", -1)),
        "cluster": F.col("cluster_name"),
        "group": group,
        "database": sanitize_file_name("database_name"),
        "major_version": F.col("major_version").cast("string"),
    }
    return F.struct(*[token_values[name].alias(name) for name in _NAME_TOKENS]).alias(
        "tokens"
    )


def with_backup_names(
    backups: DataFrame, templates: PathTemplates, base_length: Column, n_files: Column
) -> DataFrame:
    """Add the ``folders``, ``file_name`` and ``is_shortened`` columns to each backup.

    Requires ``tokens`` (from ``name_tokens``), ``type_name``, ``is_copy_only`` and ``start_time``.
    If the path, including a base directory of ``base_length`` characters, would exceed
    ``MAX_PATH_LENGTH``, the database name is truncated in the file name.
    """
    is_log = F.col("type_name") == "LOG"
    token_values = {
        **{name: F.col("tokens")[name] for name in _NAME_TOKENS},
        **{name: F.substring("started", *span) for name, span in _TIME_TOKENS.items()},
        "type": F.col("type_name"),
        "copy_only": F.when(F.col("is_copy_only"), "COPY_ONLY"),
        "file_number": F.when(n_files > 1, _file_number_placeholder(n_files)),
        "extension": F.when(is_log, templates.log_extension).otherwise(
            templates.data_extension
        ),
    }
    folders = F.array(
        *[render(folder, token_values) for folder in templates.directory.split("/")]
    )
    name_pattern = render(
        templates.file_name, token_values | {"database": F.lit(_DATABASE_PLACEHOLDER)}
    )

    def build_file_name(database: Column) -> Column:
        return F.replace("outline", F.lit(_DATABASE_PLACEHOLDER), database)

    db_name = token_values["database"]
    excess_length = F.col("excess")
    path_suffix = F.concat_ws("/", F.lit(""), "folders", build_file_name(db_name))
    prefix_length = F.greatest(
        F.length(db_name) - excess_length - len(_ELLIPSIS), F.lit(_MIN_NAME_LENGTH)
    )
    truncated_name = F.when(
        excess_length > 0, F.concat(F.left(db_name, prefix_length), F.lit(_ELLIPSIS))
    ).otherwise(db_name)
    return (
        backups.withColumn("started", utc_text("start_time"))
        .withColumns({"folders": folders, "outline": name_pattern})
        .withColumn("excess", base_length + F.length(path_suffix) - MAX_PATH_LENGTH)
        .withColumns(
            {
                "file_name": build_file_name(truncated_name),
                "is_shortened": excess_length > 0,
            }
        )
        .drop("tokens", "started", "outline", "excess")
    )


def backup_path(
    base_dir: Column,
    file_number: Column,
    n_files: Column,
    as_url: Column | bool = False,
) -> Column:
    """Build the path of one file for a row from ``with_backup_names``. URLs use forward slashes."""
    placeholder = _file_number_placeholder(n_files)
    file_name = F.replace(
        "file_name",
        placeholder,
        F.lpad(file_number.cast("string"), F.length(placeholder), "0"),
    )
    separator = F.when(base_dir.startswith("/") | as_url, "/").otherwise("\\")
    return F.call_function("concat_ws", separator, base_dir, "folders", file_name)


def _file_number_placeholder(n_files: Column) -> Column:
    return F.repeat(F.lit(_DIGIT_PLACEHOLDER), F.length(n_files.cast("string")))


def build_manifest(
    history: DataFrame, catalog: DataFrame, servers: DataFrame, templates: PathTemplates
) -> DataFrame:
    """Build each recorded backup's standard path, as one file in its server's first directory."""
    type_conditions = {
        "FULL": is_backup_type(FULL),
        "DIFF": is_backup_type(DIFFERENTIAL),
        "LOG": is_backup_type(LOG),
    }
    backups = (
        history.filter(is_backup_type(FULL, DIFFERENTIAL, LOG))
        .select(
            "backup_id",
            *DATABASE_KEY,
            first_matching_condition(type_conditions).alias("type_name"),
            "start_time",
        )
        .distinct()
        .withColumn("is_copy_only", F.lit(False))
    )
    destinations = (
        catalog.filter(sanitize_file_name("database_name") != "")
        .join(
            get_server_layouts(servers).filter(length("backup_dirs") > 0), "instance_id"
        )
        .select(*DATABASE_KEY, F.get("backup_dirs", 0).alias("base"), name_tokens())
    )
    base_dir, one = F.col("base"), F.lit(1)
    joined = Groups.measure(history, DATABASE_KEY).look_up(backups, destinations)
    return with_backup_names(joined, templates, F.length(base_dir), one).select(
        "backup_id",
        *DATABASE_KEY,
        backup_path(base_dir, one, one).alias("backup_path"),
        "is_shortened",
    )


def plan_stripes(catalog: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign each database's backup and mirror files to directories, skipping invalid layouts."""
    directory_sets = F.posexplode(F.array("backup_dirs", "mirror_dirs")).alias(
        "side", "directories"
    )
    return (
        candidates(catalog)
        .join(layouts.filter("stripe_problem IS NULL"), "instance_id")
        .select(*DATABASE_KEY, "n_files", directory_sets)
        .filter(length("directories") > 0)
        .withColumn("file_number", F.explode(F.sequence(F.lit(1), "n_files")))
        .select(
            *DATABASE_KEY,
            (F.col("side") == 1).alias("is_mirror"),
            "file_number",
            "n_files",
            stripe_directory(F.col("directories"), F.col("file_number")).alias(
                "directory_path"
            ),
        )
    )


def backup_manifest(
    spark: SparkSession, data_dir: str, templates: PathTemplates = PathTemplates()
) -> DataFrame:
    """Build the standard path of every backup from its name tokens and start time."""
    return build_manifest(
        load(spark, data_dir, "backup_history"),
        load(spark, data_dir, "db_catalog"),
        load(spark, data_dir, "fleet_servers"),
        templates,
    )


def backup_stripe_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stripe each database's backup files across its server's backup and mirror directories.

    Servers with invalid stripe settings are excluded and written to ``invalid_stripe_settings``.
    """
    layouts = get_server_layouts(load(spark, data_dir, "fleet_servers"))
    invalid_layouts = layouts.filter("stripe_problem IS NOT NULL")
    publish(out_dir, invalid_stripe_settings=invalid_layouts)
    return plan_stripes(load(spark, data_dir, "db_catalog"), layouts)
