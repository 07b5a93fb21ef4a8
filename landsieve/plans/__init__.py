"""Job definitions: DataFrame transformations, plus the cleaning job that writes tables.

Alerts have the columns ``object_id``, ``class_name``, ``data_img`` and ``ogr_geometry``; mask
features have ``gid``, ``class_name`` and ``geom``. The yearly cleaning job maps other column names to these.
"""
