"""visitcast: weather x visitor analytics on Spark.

The library ingests daily visitor counts per district and forecast weather at
tourist spots, conforms both to a district/province geography, keeps an
incrementally loaded fact table and builds marts and reports that relate
visitor numbers to weather.  Every transform is a DataFrame function; reads
and writes happen at the edges (``visitcast.sources``) and in the jobs
(``visitcast.plans``).
"""

__version__ = "0.1.0"
