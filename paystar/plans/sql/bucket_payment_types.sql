-- include: _clean_general
SELECT Record_ID, Nature_of_Payment_or_Transfer_of_Value AS nature, type_label AS payment_type
FROM gp
