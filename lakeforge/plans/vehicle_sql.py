"""Expected results as DuckDB SQL, stating what the vehicle jobs return."""

_DECODED = """decoded AS (
  SELECT v.vin, w.manuf_name, w.vehicle_type, m.make_name, p.plant_name, v.model_year, d.model_name,
         d.desc1, d.desc2, d.desc3, d.desc4, d.desc5, d.engine, d.drive_type, d.transmission, d.mpg
  FROM (SELECT vin, substr(vin, 1, 3) AS wmi, substr(vin, 4, 5) AS vds, substr(vin, 11, 1) AS plant_code,
               CASE WHEN length(substr(vin, 10, 1)) = 1 AND strpos('ABCDEFGHJKLMNPRSTVWXY123456789', substr(vin, 10, 1)) > 0
                    THEN CAST(2009 + strpos('ABCDEFGHJKLMNPRSTVWXY123456789', substr(vin, 10, 1)) AS VARCHAR) END AS model_year
        FROM (SELECT DISTINCT vin FROM lot_stock)) v
  JOIN wmi_to_manuf w ON w.wmi = v.wmi
  JOIN manuf_to_make m ON m.manuf_id = w.manuf_id
  JOIN manuf_plants p ON p.make_id = m.make_id AND p.plant_code = v.plant_code
  JOIN make_model_vds d ON d.make_id = m.make_id AND d.vds = v.vds
  WHERE v.model_year IS NOT NULL)"""

DECODE_VINS = f"""WITH {_DECODED} SELECT * FROM decoded"""

AMBIGUOUS_VINS = f"""WITH {_DECODED} SELECT vin, count(*) AS matches FROM decoded GROUP BY vin HAVING count(*) > 1"""

_BACKFILLED = f"""{_DECODED},
uniq AS (SELECT * FROM decoded WHERE vin IN (SELECT vin FROM decoded GROUP BY vin HAVING count(*) = 1)),
filled AS (
  SELECT s.vin, s.exterior, s.interior, u.manuf_name, u.vehicle_type, u.make_name, u.plant_name, u.model_year,
         CAST(NULL AS VARCHAR) AS model_name, u.desc1, u.desc2, u.desc3, u.desc4, u.desc5, u.engine,
         u.drive_type, u.transmission, u.mpg
  FROM lot_stock s LEFT JOIN uniq u ON u.vin = s.vin)"""

BACKFILL_INVENTORY = f"""WITH {_BACKFILLED} SELECT * FROM filled"""

UNDECODED_VINS = f"""WITH {_BACKFILLED}
SELECT count(*) AS rows_remaining, count(DISTINCT vin) AS vins_remaining FROM filled WHERE manuf_name IS NULL"""

STOCK_BY_MODEL = f"""WITH {_DECODED},
single AS (SELECT vin, any_value(make_name) AS make_name, any_value(model_name) AS model_name, any_value(model_year) AS model_year
  FROM decoded GROUP BY vin HAVING count(*) = 1)
SELECT make_name, model_name, model_year, count(*) AS vehicles FROM (SELECT DISTINCT vin FROM lot_stock) LEFT JOIN single USING (vin)
GROUP BY ALL"""
