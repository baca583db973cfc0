"""wardflow: harmonize intensive-care databases with Spark.

The package turns hospital tables of ICU stays, bedside and laboratory
readings, drug administrations, medication orders and coded diagnoses into
one harmonized dataset (common stay keys, time since ICU admission, canonical
variable names and units, mapped drug ingredients), builds hourly panels and
cohort profiles from it, and exports it to the OMOP Common Data Model.

Layout:

* ``sources``   -- reading and landing tables, registries, sinks.
* ``functions`` -- column-level helpers (times, text parsing, keys, codes).
* ``operators`` -- reusable DataFrame -> DataFrame steps (joins, reshaping,
  quantiles, fills, resampling, audits, sampling, densities).
* ``plans``     -- the jobs composed from them: extraction, harmonization,
  pooling, panels, CDM tables and cohort profiles.
* ``streaming`` -- incremental refresh of the harmonized table.
"""

__version__ = "0.1.0"
