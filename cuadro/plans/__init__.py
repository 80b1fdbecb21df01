"""Analysis jobs over the migration, climate and music tables.

Each job is a function ``(spark, root, ...) -> DataFrame`` reading the tables
under the folder ``root``."""
