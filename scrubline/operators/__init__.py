"""DataFrame -> DataFrame building blocks of the cleaning jobs and reports."""
