SELECT message_id, retailstoreid, workstationid, businessdaydate, operatorname, itemcount FROM sales
