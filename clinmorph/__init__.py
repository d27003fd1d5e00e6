"""clinmorph: turn a raw electronic health record extract into a pseudonymised
research common data model with Spark DataFrame jobs."""

__version__ = "0.1.0"
