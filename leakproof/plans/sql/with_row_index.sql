SELECT row_number() OVER () - 1 AS row_index, id, addicted_label FROM survey_train
