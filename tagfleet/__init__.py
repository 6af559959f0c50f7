"""tagfleet: fleet analytics for BLE sensor-tag telemetry on Apache Spark.

Tags broadcast temperature and three-axis acceleration; hubs hear them, batch the
readings and publish them to a warehouse. This package turns radio captures,
advertisements, hub files and delivered messages into measurement tables and
answers fleet questions over them: which tags report, which hubs are healthy, which
tags are nearest each hub and which were flipped over, and when.

Layout:
    functions/  column expressions (hex decoding, civil time, text formats)
    sources/    readers of captures, line files and delivered messages
    operators/  DataFrame-to-DataFrame transformations
    sinks/      writers of tables, CSV bundles and JSON lines
    plans/      jobs over a folder of tables, one per fleet question
    streaming/  the same jobs as Structured Streaming queries
"""
