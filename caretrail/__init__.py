"""caretrail: hospital admission records from landed files to clinical KPIs, on Spark.

Landed CSV rows and HL7 messages become a bronze history, a masked and
deduplicated silver layer of stays, and gold KPI tables. Every step is a
DataFrame function built from Spark built-ins.
"""
