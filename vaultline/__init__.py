"""vaultline: a retail-banking warehouse and analytics library on Spark.

Raw bank extracts are cleaned, modelled as a star schema and analysed with
plain DataFrame jobs; see the README for the list of jobs.
"""
