"""Reading landed feeds, and writing and reading date-partitioned snapshot stores."""
