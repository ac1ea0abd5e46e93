"""Table storage backends: Parquet directories on any Hadoop file system, or a relational database."""
