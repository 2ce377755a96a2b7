"""fleetbridge: data exchange with fleets of weighing and labelling devices, on Spark.

The library ingests the files devices upload (fixed-width and positional CSV
production actuals, acknowledgement files, agent logs), builds the files sent
down to devices (masters, sorting instructions, control markers), and keeps the
command, delivery and reply ledgers for every device at once.

Every operator is a plain ``DataFrame -> DataFrame`` function; the jobs in
``fleetbridge.plans`` compose them over a folder of Parquet tables.
"""

__version__ = "0.1.0"
