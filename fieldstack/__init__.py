"""fieldstack: field-survey warehouse jobs written as Spark DataFrame plans.

Sub-packages:
  functions  -- Column helpers (parsing answers typed as text, naming, geometry)
  sources    -- reading warehouse tables, captured webhook bodies and dropped files
  operators  -- DataFrame -> DataFrame building blocks (conforming, quality checks,
                marts, star schema, dashboard measures, assertions, table transforms,
                ingestion steps)
  plans      -- jobs that read a warehouse folder and compose operators
  streaming  -- Structured Streaming versions of the ingestion jobs
"""

from fieldstack.session import get_session

__all__ = ["get_session"]
